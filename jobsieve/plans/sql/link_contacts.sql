-- Job of each unlinked contact: its employer's earliest-added job.
WITH o AS (
  SELECT * FROM stored_contacts WHERE job_id IS NULL OR job_id NOT IN (SELECT id FROM stored_jobs)
), f AS (
  SELECT company, id FROM (
    SELECT company, id, row_number() OVER (PARTITION BY company ORDER BY date_added, id) AS rn
    FROM stored_jobs) WHERE rn = 1
)
SELECT o.id, o.company, f.id AS job_id FROM o LEFT JOIN f ON o.company = f.company
