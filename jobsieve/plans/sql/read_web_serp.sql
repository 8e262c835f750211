-- Ranked web results of successful responses.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'web_serp' AND status BETWEEN 200 AND 299),
a AS (SELECT *, CASE WHEN json_type(b, '$.organic_results') = 'ARRAY' THEN json_extract(b, '$.organic_results') END AS a FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT *, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i)
SELECT seq, search_term, CAST(pos + 1 AS INTEGER) AS rank, json_extract_string(it, '$.title') AS title,
       json_extract_string(it, '$.link') AS link, json_extract_string(it, '$.snippet') AS snippet,
       json_extract_string(it, '$.source') AS source, json_extract_string(it, '$.domain') AS domain
FROM t
