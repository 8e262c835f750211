-- Pacific-time date strings and a 150-character excerpt of each stored job.
SELECT id,
       strftime(timezone('America/Los_Angeles', date_added), '%b %-d, %Y, %I:%M %p') AS added,
       strftime(timezone('America/Los_Angeles', date_added), '%b %-d') AS short,
       CASE WHEN job_details IS NULL THEN ''
            WHEN length(job_details) <= 150 THEN job_details
            ELSE substr(job_details, 1, 150) || '...' END AS excerpt
FROM stored_jobs
