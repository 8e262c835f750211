-- Distinct posting places per board search.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, search_location, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'board' AND status = 201),
a AS (SELECT *, CASE WHEN json_type(b, '$.returnvalue.data') = 'ARRAY' THEN json_extract(b, '$.returnvalue.data') END AS a FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT search_term, search_location, json_extract(a, '$[' || pos || ']') AS it FROM i)
SELECT search_term, search_location,
  coalesce(nullif(json_extract_string(it, '$.location.city'), ''), nullif(json_extract_string(it, '$.location.fullAddress'), ''), 'Unknown location') AS place,
  count(*) AS postings
FROM t GROUP BY ALL
