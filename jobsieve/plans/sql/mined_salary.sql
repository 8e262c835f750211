-- Pay of job-search postings from the last Compensation highlight block with
-- a pay match, else from the description.
WITH r AS (
  SELECT DISTINCT response_seq, body AS b
  FROM feed_responses WHERE feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND json_valid(body)),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a
      FROM r WHERE coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
s AS (
  SELECT seq,
    list_filter(
      list_transform(
        list_filter(CASE WHEN json_type(it, '$.job_highlights') = 'ARRAY' THEN CAST(json_extract(it, '$.job_highlights[*]') AS JSON[]) ELSE [] END,
                    lambda h: contains(json_extract_string(h, '$.title'), 'Compensation')),
        lambda h: array_to_string(coalesce(CAST(json_extract_string(h, '$.items[*]') AS VARCHAR[]), []), ' ')),
      lambda x: regexp_matches(x, '(?i)\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)')) AS texts,
    coalesce(json_extract_string(it, '$.description'), '') AS descr
  FROM t),
src AS (SELECT seq, CASE WHEN len(texts) > 0 THEN texts[len(texts)] ELSE descr END AS x FROM s),
m AS (
  SELECT seq,
    regexp_extract(x, '(?i)\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)(?:\s*-\s*\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?))?(?:\s*(?:(?:per|an|a|/)\s*)?(hour|hr|year|month|week|day)s?\b)?', 1) AS a,
    regexp_extract(x, '(?i)\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)(?:\s*-\s*\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?))?(?:\s*(?:(?:per|an|a|/)\s*)?(hour|hr|year|month|week|day)s?\b)?', 2) AS b,
    lower(regexp_extract(x, '(?i)\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)(?:\s*-\s*\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?))?(?:\s*(?:(?:per|an|a|/)\s*)?(hour|hr|year|month|week|day)s?\b)?', 3)) AS unit
  FROM src)
SELECT seq,
  TRY_CAST(nullif(replace(a, ',', ''), '') AS DOUBLE) AS salary_min,
  coalesce(TRY_CAST(nullif(replace(b, ',', ''), '') AS DOUBLE), TRY_CAST(nullif(replace(a, ',', ''), '') AS DOUBLE)) AS salary_max,
  CASE WHEN unit IN ('hour', 'hr') THEN 'hourly' WHEN unit = 'day' THEN 'daily' WHEN unit = 'week' THEN 'weekly'
       WHEN unit = 'month' THEN 'monthly' ELSE 'yearly' END AS salary_period,
  'USD' AS salary_currency
FROM m
