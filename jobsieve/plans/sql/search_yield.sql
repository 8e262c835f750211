-- Rows returned per search term and location over the full grid, zeros included.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, coalesce(search_location, 'United States') AS search_location,
         status, page_size, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'structured'),
n AS (
  SELECT *, status BETWEEN 200 AND 299 AS ok,
         CASE WHEN status BETWEEN 200 AND 299 AND json_type(b) = 'OBJECT' THEN coalesce(
           CASE WHEN json_type(b, '$.data') = 'ARRAY' THEN json_array_length(b, '$.data') END,
           CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_array_length(b, '$.jobs') END, 0) ELSE 0 END AS returned
  FROM r),
cells AS (
  SELECT search_term, search_location, count(*) AS searches, count(*) FILTER (WHERE ok) AS ok,
         sum(returned) AS returned, sum(page_size) AS requested
  FROM n GROUP BY ALL),
grid AS (
  SELECT t.search_term, l.search_location
  FROM (SELECT DISTINCT search_term FROM n) t, (SELECT DISTINCT search_location FROM n) l)
SELECT g.search_term, g.search_location, coalesce(c.searches, 0) AS searches, coalesce(c.ok, 0) AS ok,
       CAST(coalesce(c.returned, 0) AS BIGINT) AS returned,
       CAST(CASE WHEN coalesce(c.ok, 0) > 0 THEN coalesce(c.returned, 0) // c.ok ELSE 0 END AS BIGINT) AS avg_per_ok,
       CAST(coalesce(c.requested, 0) AS BIGINT) AS requested,
       CAST(coalesce(c.requested, 0) - coalesce(c.returned, 0) AS BIGINT) AS shortfall,
       CAST(coalesce(c.returned, 0) AS BIGINT) AS credits
FROM grid g LEFT JOIN cells c ON c.search_term IS NOT DISTINCT FROM g.search_term AND c.search_location = g.search_location
