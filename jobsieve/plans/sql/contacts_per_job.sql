-- Contacts of each stored job, zero included.
SELECT j.id, j.title, j.company, count(c.id) AS contacts
FROM stored_jobs j LEFT JOIN stored_contacts c ON c.job_id = j.id
GROUP BY j.id, j.title, j.company
