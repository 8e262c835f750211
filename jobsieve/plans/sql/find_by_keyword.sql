-- Stored jobs whose lower title contains 'chef' or 'manager', with the first keyword found.
SELECT id, title,
       CASE WHEN strpos(lower(title), 'chef') > 0 THEN 'chef' ELSE 'manager' END AS keyword
FROM stored_jobs
WHERE strpos(lower(title), 'chef') > 0 OR strpos(lower(title), 'manager') > 0
