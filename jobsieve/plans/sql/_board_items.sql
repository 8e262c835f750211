-- Board items of 201 responses (copies once) with seq.
SELECT response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it
FROM (
  SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos
  FROM (
    SELECT *, CASE WHEN json_type(b, '$.returnvalue.data') = 'ARRAY' THEN json_extract(b, '$.returnvalue.data') END AS a
    FROM (SELECT DISTINCT response_seq, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
          FROM feed_responses WHERE feed = 'board' AND status = 201))
  WHERE a IS NOT NULL)
