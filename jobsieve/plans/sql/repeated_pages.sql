-- Pages after the first whose first posting equals the search's first page.
WITH r AS (
  SELECT DISTINCT response_seq, run_id, feed, search_term, search_location, page,
         CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses),
f AS (
  SELECT *, CASE
      WHEN feed = 'structured' THEN coalesce(
        CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN json_extract(b, '$.data[0]') END,
        CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs[0]') END)
      WHEN feed = 'board' THEN CASE WHEN json_type(b, '$.returnvalue.data') = 'ARRAY' THEN json_extract(b, '$.returnvalue.data[0]') END
      ELSE CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs[0]') END END AS it
  FROM r),
k AS (
  SELECT *, CASE
      WHEN feed = 'structured' THEN coalesce(nullif(json_extract_string(it, '$.id'), ''), nullif(json_extract_string(it, '$.job_id'), ''))
      WHEN feed = 'board' THEN json_extract_string(it, '$.jobKey')
      WHEN feed = 'multiboard' THEN coalesce(nullif(json_extract_string(it, '$.job_id'), ''), nullif(json_extract_string(it, '$.id'), ''))
      WHEN feed = 'jobs_serp' AND it IS NOT NULL THEN coalesce(json_extract_string(it, '$.title'), '') || '|' || coalesce(json_extract_string(it, '$.company_name'), '')
    END AS first_key
  FROM f),
base AS (
  SELECT run_id, feed, search_term, search_location, first_key AS base_key FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, feed, search_term, search_location ORDER BY response_seq) AS rn
    FROM k WHERE page = 1) WHERE rn = 1)
SELECT k.response_seq, k.page, k.first_key,
       coalesce(k.first_key IS NOT NULL AND b.base_key IS NOT NULL AND k.first_key = b.base_key, false) AS repeated
FROM k LEFT JOIN base b ON b.run_id IS NOT DISTINCT FROM k.run_id AND b.feed = k.feed
  AND b.search_term IS NOT DISTINCT FROM k.search_term AND b.search_location IS NOT DISTINCT FROM k.search_location
WHERE k.page > 1
