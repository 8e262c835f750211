-- Landed responses, failures and items per feed in hourly windows of fetch time.
WITH r AS (
  SELECT DISTINCT response_seq, feed, status, fetched_at, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses),
n AS (
  SELECT feed, date_trunc('hour', fetched_at) AS window_start,
    NOT (CASE WHEN feed = 'board' THEN status = 201 ELSE status BETWEEN 200 AND 299 END) AS failed,
    coalesce(CASE WHEN json_type(b) <> 'OBJECT' THEN 0
      WHEN feed = 'structured' THEN coalesce(
        CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN json_array_length(b, '$.data') END,
        CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_array_length(b, '$.jobs') END)
      WHEN feed = 'board' THEN CASE WHEN json_type(b, '$.returnvalue.data') = 'ARRAY' THEN json_array_length(b, '$.returnvalue.data') END
      ELSE coalesce(
        CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_array_length(b, '$.jobs') END,
        CASE WHEN json_type(b, '$.organic_results') = 'ARRAY' THEN json_array_length(b, '$.organic_results') END) END, 0) AS items
  FROM r)
SELECT feed, window_start, count(*) AS responses, count(*) FILTER (WHERE failed) AS failed, CAST(sum(items) AS BIGINT) AS items
FROM n GROUP BY ALL
