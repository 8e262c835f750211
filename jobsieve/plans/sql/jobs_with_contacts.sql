-- Each stored job with each of its contacts; jobs without contacts once.
SELECT j.id AS job_id, j.title, j.company, c.id AS contact_id, c.name AS contact_name,
       c.email AS contact_email
FROM stored_jobs j LEFT JOIN stored_contacts c ON c.job_id = j.id
