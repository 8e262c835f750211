-- The next jobs table after merging exported records on exact (title, company).
WITH b AS ({export_records}),
k AS (
  SELECT title, company, location, salary, url FROM (
    SELECT *, row_number() OVER (PARTITION BY title, company ORDER BY file_name DESC, position DESC) AS rn
    FROM b WHERE title IS NOT NULL AND company IS NOT NULL) WHERE rn = 1),
a AS (SELECT max(last_updated) AS t FROM stored_jobs)
SELECT s.id, s.title, s.company,
       CASE WHEN k.title IS NOT NULL THEN k.location ELSE s.location END AS location,
       CASE WHEN k.title IS NOT NULL THEN k.salary ELSE s.salary END AS salary,
       CASE WHEN k.title IS NOT NULL THEN k.url ELSE s.url END AS url,
       s.date_added,
       CASE WHEN k.title IS NOT NULL THEN a.t ELSE s.last_updated END AS last_updated,
       CASE WHEN k.title IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM stored_jobs s CROSS JOIN a LEFT JOIN k ON k.title = s.title AND k.company = s.company
UNION ALL
SELECT 'j' || md5(CAST(length(k.title) AS VARCHAR) || ':' || k.title || '|' || CAST(length(k.company) AS VARCHAR) || ':' || k.company || '|'),
       k.title, k.company, k.location, k.salary, k.url, a.t, a.t, 'inserted'
FROM k CROSS JOIN a
WHERE NOT EXISTS (SELECT 1 FROM stored_jobs s WHERE s.title = k.title AND s.company = k.company)
