-- Job ids of exported records (the stored id when the exact key exists), one row per contact.
WITH b AS (
  SELECT *, CASE WHEN json_type(rec, '$.emails') = 'ARRAY' THEN CAST(json_extract(rec, '$.emails[*]') AS JSON[]) ELSE [] END AS emails
  FROM ({export_records}) WHERE title IS NOT NULL AND title <> '' AND company IS NOT NULL AND company <> ''),
e AS (SELECT s.title, s.company, min(s.id) AS id FROM stored_jobs s GROUP BY ALL),
j AS (
  SELECT b.file_name, b.position, b.emails, e.id IS NOT NULL AS existing,
    coalesce(e.id, 'j' || md5(CAST(length(b.title) AS VARCHAR) || ':' || b.title || '|' || CAST(length(b.company) AS VARCHAR) || ':' || b.company || '|')) AS job_id
  FROM b LEFT JOIN e ON e.title = b.title AND e.company = b.company)
SELECT file_name, position, job_id, json_extract_string(emails[i], '$.email') AS email, existing
FROM (SELECT *, unnest(range(1, len(emails) + 1)) AS i FROM j WHERE len(emails) > 0)
UNION ALL
SELECT file_name, position, job_id, NULL, existing FROM j WHERE len(emails) = 0
