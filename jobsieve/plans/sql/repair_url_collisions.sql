-- Taken urls made unique with a time marker.
WITH b AS ({export_records}),
a AS (SELECT epoch_ms(max(date_added)) AS m FROM stored_jobs),
f AS (
  SELECT b.*,
    url IS NOT NULL AND (
      EXISTS (SELECT 1 FROM stored_jobs s WHERE s.url = b.url)
      OR EXISTS (SELECT 1 FROM b b2 WHERE b2.url = b.url AND (b2.file_name < b.file_name OR (b2.file_name = b.file_name AND b2.position < b.position)))) AS taken
  FROM b),
k AS (SELECT *, row_number() OVER (PARTITION BY url, taken ORDER BY file_name, position) AS k FROM f)
SELECT file_name, position, url,
  CASE WHEN taken THEN url || CASE WHEN contains(url, '?') THEN '&' ELSE '?' END || 't=' || CAST(a.m + k - 1 AS VARCHAR)
       ELSE url END AS new_url
FROM k, a
