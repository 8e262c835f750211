-- Web results of successful responses (copies once) with seq.
SELECT response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it
FROM (
  SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos
  FROM (
    SELECT *, CASE WHEN json_type(b, '$.organic_results') = 'ARRAY' THEN json_extract(b, '$.organic_results') END AS a
    FROM (SELECT DISTINCT response_seq, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
          FROM feed_responses WHERE feed = 'web_serp' AND status BETWEEN 200 AND 299))
  WHERE a IS NOT NULL)
