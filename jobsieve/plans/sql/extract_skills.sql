-- Vocabulary skills in each job-search posting's description, then in its
-- Qualifications items, in vocabulary order.
WITH v AS (SELECT list(term ORDER BY priority) AS vocab FROM screen_rules WHERE ruleset = 'skills'),
r AS (
  SELECT DISTINCT response_seq, body AS b
  FROM feed_responses WHERE feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND json_valid(body)),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a
      FROM r WHERE coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
d AS (
  SELECT seq, coalesce(lower(json_extract_string(it, '$.description')), '') AS descr,
    CASE WHEN json_type(it, '$.job_highlights') = 'ARRAY' THEN
      flatten(list_transform(
        list_filter(CAST(json_extract(it, '$.job_highlights[*]') AS JSON[]), lambda h: json_extract_string(h, '$.title') = 'Qualifications'),
        lambda h: coalesce(list_transform(CAST(json_extract_string(h, '$.items[*]') AS VARCHAR[]), lambda x: lower(x)), [])))
    ELSE [] END AS quals
  FROM t)
SELECT seq,
  list_filter(vocab, lambda w: contains(descr, w))
  || list_filter(vocab, lambda w: NOT contains(descr, w) AND len(list_filter(quals, lambda q: contains(q, w))) > 0) AS skills
FROM d, v
