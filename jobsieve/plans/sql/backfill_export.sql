-- Insert-only load of exported records: each record inserted or rejected.
WITH b AS (
  SELECT * REPLACE (coalesce(nullif(title, ''), 'Unknown Title') AS title, coalesce(nullif(company, ''), 'Unknown Company') AS company),
         CASE WHEN json_type(rec, '$.emails') = 'ARRAY' THEN CAST(json_extract(rec, '$.emails[*]') AS JSON[]) ELSE [] END AS emails
  FROM ({export_records})),
f AS (
  SELECT b.*,
    length(title) > 255 OR length(company) > 255
    OR (url IS NOT NULL AND (
      EXISTS (SELECT 1 FROM stored_jobs s WHERE s.url = b.url)
      OR EXISTS (SELECT 1 FROM b b2 WHERE b2.url = b.url AND (b2.file_name < b.file_name OR (b2.file_name = b.file_name AND b2.position < b.position))))) AS rejected
  FROM b)
SELECT file_name, position, title, company, url,
  CASE WHEN rejected THEN 'rejected' ELSE 'inserted' END AS status,
  CAST(CASE WHEN rejected THEN 0 ELSE len(list_filter(emails, lambda x: coalesce(json_extract_string(x, '$.email'), '') <> '')) END AS INTEGER) AS contacts
FROM f
