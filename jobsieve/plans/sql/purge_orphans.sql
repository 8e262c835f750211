-- Contacts that survive removing those whose job is gone.
SELECT id, job_id, email FROM stored_contacts
WHERE (job_id IS NOT NULL AND job_id IN (SELECT id FROM stored_jobs))
   OR (job_id IS NULL AND EXISTS (SELECT 1 FROM stored_jobs))
