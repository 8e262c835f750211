-- Generic search envelopes: the first item array among hits, jobs, results, data.
WITH r AS (
  SELECT DISTINCT response_seq, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'hits' AND status BETWEEN 200 AND 299),
a AS (SELECT *, CASE WHEN json_type(b, '$.hits') = 'ARRAY' THEN json_extract(b, '$.hits')
                     WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs')
                     WHEN json_type(b, '$.results') = 'ARRAY' THEN json_extract(b, '$.results')
                     WHEN json_type(b, '$.data') = 'ARRAY' THEN json_extract(b, '$.data') END AS a FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT *, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i)
SELECT seq, json_extract_string(it, '$.id') AS id, json_extract_string(it, '$.title') AS title,
       json_extract_string(it, '$.company') AS company, json_extract_string(it, '$.location') AS location
FROM t
