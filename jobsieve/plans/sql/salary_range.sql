-- Least and greatest amount in each stored job's pay text, with its period.
WITH a AS (
  SELECT id, salary,
         list_transform(regexp_extract_all(coalesce(salary, ''), '[0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?'),
                        lambda x: TRY_CAST(replace(x, ',', '') AS DOUBLE)) AS amts
  FROM stored_jobs
)
SELECT id, salary,
       CASE WHEN len(amts) > 0 THEN list_min(amts) END AS salary_min,
       CASE WHEN len(amts) > 0 THEN list_max(amts) END AS salary_max,
       CASE WHEN len(amts) > 0 THEN
         CASE WHEN strpos(lower(salary), 'hour') > 0 OR strpos(lower(salary), 'hr') > 0 THEN 'hour'
              WHEN strpos(lower(salary), 'mo') > 0 THEN 'month'
              WHEN strpos(lower(salary), 'week') > 0 OR strpos(lower(salary), 'wk') > 0 THEN 'week'
              ELSE 'year' END
       END AS salary_period
FROM a
