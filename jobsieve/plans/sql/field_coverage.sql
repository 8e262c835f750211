-- Coverage of pay, non-hourly pay, addresses and contact hints among board postings.
WITH p AS ({board_items}),
f AS (
  SELECT coalesce(nullif(json_extract_string(it, '$.salary.salaryText'), ''), nullif(json_extract_string(it, '$.salaryText'), '')) AS txt,
         json_extract_string(it, '$.location.fullAddress') AS addr,
         lower(json_extract_string(it, '$.description')) AS descr
  FROM p)
SELECT count(*) AS postings,
  count(*) FILTER (WHERE txt IS NOT NULL) AS with_salary,
  count(*) FILTER (WHERE NOT (contains(lower(coalesce(txt, '')), 'hour') OR contains(lower(coalesce(txt, '')), '/hr'))) AS not_hourly,
  count(*) FILTER (WHERE addr IS NOT NULL AND addr <> '') AS with_address,
  count(*) FILTER (WHERE contains(coalesce(descr, ''), '@') OR contains(coalesce(descr, ''), 'contact')) AS contact_hint
FROM f
