-- Compact stored pay string of board postings: 'USD 75000 - 90000 yearly'.
WITH p AS ({board_items}),
n AS (
  SELECT seq,
    CASE WHEN json_type(it, '$.salary.salaryMin') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(it, '$.salary.salaryMin') AS DOUBLE) END AS lo,
    CASE WHEN json_type(it, '$.salary.salaryMax') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(it, '$.salary.salaryMax') AS DOUBLE) END AS hi,
    coalesce(json_extract_string(it, '$.salary.salaryCurrency'), 'USD') AS cur,
    coalesce(json_extract_string(it, '$.salary.salaryType'), '') AS kind
  FROM p)
SELECT seq,
  CASE WHEN lo IS NOT NULL AND hi IS NOT NULL AND lo <> 0 AND hi <> 0 THEN
    cur || ' ' || (CASE WHEN lo = floor(lo) THEN CAST(CAST(lo AS BIGINT) AS VARCHAR) ELSE CAST(lo AS VARCHAR) END)
    || ' - ' || (CASE WHEN hi = floor(hi) THEN CAST(CAST(hi AS BIGINT) AS VARCHAR) ELSE CAST(hi AS VARCHAR) END)
    || ' ' || kind
  ELSE '' END AS salary
FROM n
