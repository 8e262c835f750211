-- Readable pay label of board postings, from the feed's text or its numbers.
WITH p AS ({board_items}),
n AS (
  SELECT seq,
    coalesce(nullif(json_extract_string(it, '$.salary.salaryText'), ''), nullif(json_extract_string(it, '$.salaryText'), '')) AS txt,
    CASE WHEN json_type(it, '$.salary.salaryMin') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN format('{:,}', CAST(floor(CAST(json_extract(it, '$.salary.salaryMin') AS DOUBLE) + 0.5) AS BIGINT)) END AS lo,
    CASE WHEN json_type(it, '$.salary.salaryMax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN format('{:,}', CAST(floor(CAST(json_extract(it, '$.salary.salaryMax') AS DOUBLE) + 0.5) AS BIGINT)) END AS hi,
    json_extract_string(it, '$.salary.salaryCurrency') AS cur,
    json_extract_string(it, '$.salary.salaryType') AS kind
  FROM p),
l AS (
  SELECT *, CASE WHEN cur IS NULL OR cur = 'USD' THEN '$' ELSE cur || ' ' END AS px FROM n)
SELECT seq,
  CASE WHEN txt IS NOT NULL THEN txt
       WHEN lo IS NULL AND hi IS NULL THEN ''
       ELSE (CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN px || lo || ' - ' || px || hi
                  WHEN lo IS NOT NULL THEN px || lo
                  ELSE 'Up to ' || px || hi END)
            || (CASE kind WHEN 'yearly' THEN ' a year' WHEN 'hourly' THEN ' an hour' WHEN 'monthly' THEN ' a month' ELSE '' END)
  END AS label
FROM l
