-- Canonical structured postings: items of 2xx structured responses (copies
-- once), seq = response_seq * 100000 + position, aliases first-filled with
-- the feed's defaults and annual pay rounded half up.
SELECT run_id, response_seq, seq, search_term, search_location, fetched_at, it,
       coalesce(nullif(json_extract_string(it, '$.title'), ''), nullif(json_extract_string(it, '$.job_title'), ''), 'No title') AS title,
       coalesce(nullif(json_extract_string(it, '$.company_name'), ''), nullif(json_extract_string(it, '$.company'), ''), 'Unknown Company') AS company,
       coalesce(nullif(json_extract_string(it, '$.location'), ''), nullif(json_extract_string(it, '$.job_location'), ''),
                nullif(json_extract_string(it, '$.city'), ''), 'Location not specified') AS location,
       coalesce(nullif(json_extract_string(it, '$.apply_url'), ''), nullif(json_extract_string(it, '$.url'), ''),
                nullif(json_extract_string(it, '$.job_url'), ''), '') AS apply_link,
       coalesce(nullif(json_extract_string(it, '$.company_url'), ''), nullif(json_extract_string(it, '$.company_website'), ''),
                nullif(json_extract_string(it, '$.company_domain'), ''), '') AS company_website,
       coalesce(nullif(json_extract_string(it, '$.salary_text'), ''), nullif(json_extract_string(it, '$.compensation_text'), ''),
                nullif(json_extract_string(it, '$.salary_string'), ''), '') AS salary,
       floor(coalesce(
         CASE WHEN json_type(it, '$.compensation_annual_min_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND CAST(json_extract(it, '$.compensation_annual_min_usd') AS DOUBLE) <> 0
              THEN CAST(json_extract(it, '$.compensation_annual_min_usd') AS DOUBLE) END,
         CASE WHEN json_type(it, '$.salary_min_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND CAST(json_extract(it, '$.salary_min_usd') AS DOUBLE) <> 0
              THEN CAST(json_extract(it, '$.salary_min_usd') AS DOUBLE) END) + 0.5) AS salary_min,
       floor(coalesce(
         CASE WHEN json_type(it, '$.compensation_annual_max_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND CAST(json_extract(it, '$.compensation_annual_max_usd') AS DOUBLE) <> 0
              THEN CAST(json_extract(it, '$.compensation_annual_max_usd') AS DOUBLE) END,
         CASE WHEN json_type(it, '$.salary_max_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               AND CAST(json_extract(it, '$.salary_max_usd') AS DOUBLE) <> 0
              THEN CAST(json_extract(it, '$.salary_max_usd') AS DOUBLE) END) + 0.5) AS salary_max,
       coalesce(nullif(json_extract_string(it, '$.id'), ''), nullif(json_extract_string(it, '$.job_id'), '')) AS job_key
FROM (
  SELECT run_id, response_seq, search_term, search_location, fetched_at,
         response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it
  FROM (
    SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos
    FROM (
      SELECT *,
             CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
                  WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs') END AS a
      FROM (SELECT DISTINCT run_id, response_seq, search_term, search_location, fetched_at, body
            FROM feed_responses
            WHERE feed = 'structured' AND status BETWEEN 200 AND 299
              AND json_valid(body) AND json_type(body) = 'OBJECT')
    ) WHERE a IS NOT NULL
  )
)
