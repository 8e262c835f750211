-- Labelled row count per stored table.
SELECT 'jobs' AS label, count(*) AS rows FROM stored_jobs
UNION ALL SELECT 'contacts', count(*) FROM stored_contacts
UNION ALL SELECT 'exclusions', count(*) FROM exclusions
