-- Job-search postings of successful JSON responses without an error member.
WITH r AS (
  SELECT DISTINCT response_seq, body AS b
  FROM feed_responses WHERE feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND json_valid(body)),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a,
             json_extract_string(b, '$.pagination.next_page_token') AS next_token
      FROM r WHERE coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT *, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i)
SELECT seq, json_extract_string(it, '$.title') AS title, json_extract_string(it, '$.company_name') AS company,
       json_extract_string(it, '$.via') AS via, json_extract_string(it, '$.detected_extensions.posted_at') AS posted_at,
       next_token,
       CAST(CASE WHEN json_type(it, '$.job_highlights') = 'ARRAY' THEN json_array_length(it, '$.job_highlights') ELSE 0 END AS INTEGER) AS highlights
FROM t
