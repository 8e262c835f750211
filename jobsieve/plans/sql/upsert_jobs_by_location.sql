-- Jobs table after merging exported records keyed by (title, company, location);
-- a record without location always inserts its own row.
WITH b AS (SELECT * REPLACE (coalesce(nullif(company, ''), 'Unknown Company') AS company) FROM ({export_records}) WHERE title IS NOT NULL),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title, company, location,
                                              CASE WHEN location IS NULL THEN file_name END,
                                              CASE WHEN location IS NULL THEN position END
                                 ORDER BY file_name DESC, position DESC) AS rn
    FROM b) WHERE rn = 1),
a AS (SELECT max(last_updated) AS t FROM stored_jobs),
n AS (SELECT '5:' || chr(0) || 'null|' AS nul)
SELECT s.id,
       CASE WHEN k.title IS NOT NULL THEN k.title ELSE s.title END AS title,
       CASE WHEN k.title IS NOT NULL THEN k.company ELSE s.company END AS company,
       CASE WHEN k.title IS NOT NULL THEN k.location ELSE s.location END AS location,
       CASE WHEN k.title IS NOT NULL THEN k.salary ELSE s.salary END AS salary,
       CASE WHEN k.title IS NOT NULL THEN k.url ELSE s.url END AS url,
       s.date_added,
       CASE WHEN k.title IS NOT NULL THEN a.t ELSE s.last_updated END AS last_updated,
       CASE WHEN k.title IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM stored_jobs s CROSS JOIN a
LEFT JOIN k ON k.location IS NOT NULL AND k.title = s.title AND k.company = s.company AND k.location = s.location
UNION ALL
SELECT 'j' || md5(CAST(length(k.title) AS VARCHAR) || ':' || k.title || '|' || CAST(length(k.company) AS VARCHAR) || ':' || k.company || '|'
                  || CASE WHEN k.location IS NULL THEN n.nul ELSE CAST(length(k.location) AS VARCHAR) || ':' || k.location || '|' END
                  || CASE WHEN k.location IS NULL THEN CAST(length(k.file_name) AS VARCHAR) || ':' || k.file_name || '|' ELSE n.nul END
                  || CASE WHEN k.location IS NULL THEN CAST(length(CAST(k.position AS VARCHAR)) AS VARCHAR) || ':' || CAST(k.position AS VARCHAR) || '|' ELSE n.nul END),
       k.title, k.company, k.location, k.salary, k.url, a.t, a.t, 'inserted'
FROM k CROSS JOIN a CROSS JOIN n
WHERE k.location IS NULL OR NOT EXISTS (
  SELECT 1 FROM stored_jobs s WHERE s.title = k.title AND s.company = k.company AND s.location = k.location)
