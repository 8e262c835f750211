-- Postings of the structured, board, multiboard and job-search feeds with each
-- feed's defaults and its response's fetch time.
WITH r AS (
  SELECT DISTINCT response_seq, feed, status, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed IN ('structured', 'board', 'multiboard', 'jobs_serp')),
ok AS (
  SELECT *, CASE
      WHEN feed = 'structured' AND status BETWEEN 200 AND 299 AND json_type(b) = 'OBJECT' THEN coalesce(
        CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN json_extract(b, '$.data') END,
        CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END)
      WHEN feed = 'board' AND status = 201 THEN CASE WHEN json_type(b, '$.returnvalue.data') = 'ARRAY' THEN json_extract(b, '$.returnvalue.data') END
      WHEN feed = 'multiboard' AND status BETWEEN 200 AND 299 THEN CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END
      WHEN feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND b <> 'null' AND coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'
        THEN CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END
    END AS a
  FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM ok WHERE a IS NOT NULL),
t AS (SELECT feed, fetched_at, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i)
SELECT feed, seq, fetched_at,
  CASE feed
    WHEN 'structured' THEN coalesce(nullif(json_extract_string(it, '$.title'), ''), nullif(json_extract_string(it, '$.job_title'), ''), 'No title')
    WHEN 'jobs_serp' THEN coalesce(nullif(json_extract_string(it, '$.title'), ''), 'Unknown Title')
    ELSE coalesce(nullif(json_extract_string(it, '$.title'), ''), 'No title') END AS title,
  CASE feed
    WHEN 'structured' THEN coalesce(nullif(json_extract_string(it, '$.company_name'), ''), nullif(json_extract_string(it, '$.company'), ''), 'Unknown Company')
    WHEN 'board' THEN coalesce(nullif(json_extract_string(it, '$.companyName'), ''), nullif(json_extract_string(it, '$.company'), ''), 'Company not specified')
    WHEN 'multiboard' THEN coalesce(nullif(json_extract_string(it, '$.company'), ''), 'No company')
    ELSE coalesce(nullif(json_extract_string(it, '$.company_name'), ''), 'Unknown Company') END AS company
FROM t
