-- Multiboard pay text read as a leading minimum and a maximum after a hyphen.
WITH r AS (
  SELECT DISTINCT response_seq, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'multiboard' AND status BETWEEN 200 AND 299),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT response_seq * 100000 + pos AS seq, json_extract_string(json_extract(a, '$[' || pos || ']'), '$.salary') AS s FROM i)
SELECT seq,
  CAST(nullif(replace(regexp_extract(s, '[0-9,]*[0-9][0-9,]*'), ',', ''), '') AS DOUBLE) AS salary_min,
  CAST(nullif(replace(regexp_extract(s, '-[ $]*([0-9,]*[0-9][0-9,]*)', 1), ',', ''), '') AS DOUBLE) AS salary_max
FROM t
