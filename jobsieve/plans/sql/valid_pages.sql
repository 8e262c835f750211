-- Each search's pages up to and including its first terminal page, page <= 50.
WITH r AS (
  SELECT DISTINCT response_seq, run_id, feed, search_term, search_location, page, page_size, status, body
  FROM feed_responses),
d AS (
  SELECT * REPLACE (CASE WHEN json_valid(body) THEN body ELSE '0' END AS body),
         json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT' AS obj FROM r),
n AS (
  SELECT *,
    CAST(coalesce(CASE
      WHEN NOT obj THEN 0
      WHEN feed = 'structured' THEN coalesce(
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') END,
        CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_array_length(body, '$.jobs') END)
      WHEN feed = 'board' THEN
        CASE WHEN json_type(body, '$.returnvalue.data') = 'ARRAY' THEN json_array_length(body, '$.returnvalue.data') END
      ELSE coalesce(
        CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_array_length(body, '$.jobs') END,
        CASE WHEN json_type(body, '$.organic_results') = 'ARRAY' THEN json_array_length(body, '$.organic_results') END)
    END, 0) AS INTEGER) AS items,
    CASE WHEN obj THEN json_extract_string(CASE WHEN obj THEN body ELSE '{}' END, '$.pagination.next_page_token') END AS token
  FROM d),
t AS (
  SELECT *,
    (NOT (CASE WHEN feed = 'board' THEN status = 201 ELSE status BETWEEN 200 AND 299 END))
    OR items = 0 OR items < page_size OR (feed = 'jobs_serp' AND token IS NULL) AS terminal
  FROM n)
SELECT response_seq, run_id, feed, page, items, terminal FROM t
WHERE page <= 50 AND NOT EXISTS (
  SELECT 1 FROM t u
  WHERE u.run_id IS NOT DISTINCT FROM t.run_id AND u.feed = t.feed
    AND u.search_term IS NOT DISTINCT FROM t.search_term
    AND u.search_location IS NOT DISTINCT FROM t.search_location
    AND u.terminal AND (u.page < t.page OR (u.page = t.page AND u.response_seq < t.response_seq)))
