-- Contact candidates: many per domain lookup, one per company lookup.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, search_location, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'contacts' AND status BETWEEN 200 AND 299),
d AS (
  SELECT response_seq, search_term, json_extract(b, '$.data.emails') AS a FROM r
  WHERE search_location = 'domain' AND json_type(b, '$.data.emails') = 'ARRAY'),
de AS (
  SELECT response_seq, search_term, json_extract(a, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM d)),
c AS (
  SELECT response_seq, search_term, json_extract(b, '$.data.email') AS e FROM r
  WHERE search_location = 'company' AND json_type(b, '$.data.email') = 'OBJECT')
SELECT response_seq, 'domain' AS lookup, NULL::VARCHAR AS company, search_term AS domain,
       json_extract_string(e, '$.value') AS email, json_extract_string(e, '$.first_name') AS first_name,
       json_extract_string(e, '$.last_name') AS last_name, json_extract_string(e, '$.position') AS position,
       TRY_CAST(json_extract_string(e, '$.confidence') AS INTEGER) AS confidence
FROM de WHERE json_extract_string(e, '$.value') IS NOT NULL
UNION ALL
SELECT response_seq, 'company', search_term, NULL,
       json_extract_string(e, '$.value'), json_extract_string(e, '$.first_name'),
       json_extract_string(e, '$.last_name'), NULL,
       TRY_CAST(json_extract_string(e, '$.confidence') AS INTEGER)
FROM c WHERE json_extract_string(e, '$.value') IS NOT NULL
