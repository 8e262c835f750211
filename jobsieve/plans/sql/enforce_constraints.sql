-- Each exported record accepted or rejected (with its contacts) by the table rules.
WITH b AS ({export_records}),
e AS (
  SELECT *, CASE WHEN json_type(rec, '$.emails') = 'ARRAY' THEN CAST(json_extract(rec, '$.emails[*]') AS JSON[]) ELSE [] END AS emails
  FROM b),
f AS (
  SELECT e.*,
    url IS NOT NULL AND (
      EXISTS (SELECT 1 FROM stored_jobs s WHERE s.url = e.url)
      OR EXISTS (SELECT 1 FROM b b2 WHERE b2.url = e.url AND (b2.file_name < e.file_name OR (b2.file_name = e.file_name AND b2.position < e.position)))) AS taken
  FROM e)
SELECT file_name, position, title, url,
  CASE WHEN title IS NULL OR title = '' THEN 'null_title'
       WHEN company IS NULL OR company = '' THEN 'null_company'
       WHEN length(title) > 255 OR length(company) > 255 OR length(location) > 255 OR length(salary) > 255
            OR len(list_filter(emails, lambda x: length(json_extract_string(x, '$.email')) > 255)) > 0 THEN 'too_long'
       WHEN len(list_filter(emails, lambda x: coalesce(json_extract_string(x, '$.email'), '') = '')) > 0 THEN 'null_email'
       WHEN taken THEN 'url_taken' END IS NULL AS accepted,
  CASE WHEN title IS NULL OR title = '' THEN 'null_title'
       WHEN company IS NULL OR company = '' THEN 'null_company'
       WHEN length(title) > 255 OR length(company) > 255 OR length(location) > 255 OR length(salary) > 255
            OR len(list_filter(emails, lambda x: length(json_extract_string(x, '$.email')) > 255)) > 0 THEN 'too_long'
       WHEN len(list_filter(emails, lambda x: coalesce(json_extract_string(x, '$.email'), '') = '')) > 0 THEN 'null_email'
       WHEN taken THEN 'url_taken' END AS reason,
  CAST(len(emails) AS INTEGER) AS contacts
FROM f
