-- Job-search postings flagged when their lower (title, company) is stored.
WITH r AS (
  SELECT DISTINCT response_seq, body AS b
  FROM feed_responses WHERE feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND json_valid(body)),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a
      FROM r WHERE coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
p AS (
  SELECT seq, coalesce(nullif(json_extract_string(it, '$.title'), ''), 'Unknown Title') AS title,
         coalesce(nullif(json_extract_string(it, '$.company_name'), ''), 'Unknown Company') AS company
  FROM t)
SELECT seq, title, company,
       EXISTS (SELECT 1 FROM stored_jobs j WHERE lower(j.title) = lower(p.title) AND lower(j.company) = lower(p.company)) AS known
FROM p
