-- Item outcomes of every scheduled run over the structured feed.
-- Items of 2xx responses (copies once), pages after a search's first empty or
-- short page ignored; each item gets the first outcome that holds, in the
-- order seen_url, hourly, under_floor, excluded, duplicate, known, new.
WITH resp AS (
  SELECT DISTINCT run_id, response_seq, search_term, search_location, page, page_size, body
  FROM feed_responses
  WHERE feed = 'structured' AND status BETWEEN 200 AND 299
),
arr AS (
  SELECT *,
         CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
              WHEN json_valid(body) AND json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs')
         END AS a
  FROM resp
),
pages AS (
  SELECT *, CAST(coalesce(json_array_length(a), 0) AS BIGINT) AS n,
         coalesce(json_array_length(a), 0) = 0 OR coalesce(json_array_length(a), 0) < page_size AS terminal
  FROM arr
),
valid AS (
  SELECT p.* FROM pages p
  WHERE NOT EXISTS (
    SELECT 1 FROM pages q
    WHERE q.run_id = p.run_id
      AND q.search_term IS NOT DISTINCT FROM p.search_term
      AND q.search_location IS NOT DISTINCT FROM p.search_location
      AND q.terminal
      AND (q.page < p.page OR (q.page = p.page AND q.response_seq < p.response_seq)))
),
exploded AS (
  SELECT run_id, response_seq, a, unnest(range(n)) AS pos FROM valid
),
items AS (
  SELECT run_id, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it
  FROM exploded
),
fields AS (
  SELECT run_id, seq,
         coalesce(nullif(json_extract_string(it, '$.title'), ''), nullif(json_extract_string(it, '$.job_title'), ''), 'No title') AS title,
         coalesce(nullif(json_extract_string(it, '$.company_name'), ''), nullif(json_extract_string(it, '$.company'), ''), 'Unknown Company') AS company,
         regexp_replace(coalesce(nullif(json_extract_string(it, '$.apply_url'), ''), nullif(json_extract_string(it, '$.url'), ''),
                                 nullif(json_extract_string(it, '$.job_url'), ''), ''),
                        '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS apply_link,
         coalesce(nullif(json_extract_string(it, '$.salary_text'), ''), nullif(json_extract_string(it, '$.compensation_text'), ''),
                  nullif(json_extract_string(it, '$.salary_string'), '')) AS salary,
         floor(0.5 + coalesce(
           CASE WHEN json_type(it, '$.compensation_annual_min_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract(it, '$.compensation_annual_min_usd') AS DOUBLE) <> 0
                THEN CAST(json_extract(it, '$.compensation_annual_min_usd') AS DOUBLE) END,
           CASE WHEN json_type(it, '$.salary_min_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND CAST(json_extract(it, '$.salary_min_usd') AS DOUBLE) <> 0
                THEN CAST(json_extract(it, '$.salary_min_usd') AS DOUBLE) END)) AS salary_min
  FROM items
),
starts AS (
  SELECT run_id, min(fetched_at) AS run_start FROM feed_responses GROUP BY run_id
),
blocked_titles AS (SELECT DISTINCT term FROM screen_rules WHERE ruleset = 'blocked_titles'),
blocked_employers AS (
  SELECT DISTINCT term FROM screen_rules WHERE ruleset = 'blocked_employers'
  UNION SELECT lower(company_name) FROM exclusions WHERE is_active AND company_name <> ''
  UNION SELECT lower(parent_company) FROM exclusions WHERE is_active AND parent_company <> ''
),
early AS (
  SELECT f.*,
         CASE
           WHEN coalesce(f.apply_link, '') <> '' AND EXISTS (
             SELECT 1 FROM stored_jobs j
             WHERE j.url = f.apply_link
               AND j.date_added BETWEEN s.run_start - INTERVAL 15 DAY AND s.run_start) THEN 'seen_url'
           WHEN contains(lower(f.salary), 'hour') OR contains(lower(f.salary), '/hr') THEN 'hourly'
           WHEN f.salary_min < 55000 THEN 'under_floor'
           WHEN EXISTS (SELECT 1 FROM blocked_titles b WHERE contains(lower(f.title), b.term))
             OR EXISTS (SELECT 1 FROM blocked_employers b WHERE contains(lower(f.company), b.term)) THEN 'excluded'
         END AS stage,
         lower(regexp_replace(f.title, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS tk,
         lower(regexp_replace(f.company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS ck
  FROM fields f JOIN starts s USING (run_id)
),
firsts AS (
  SELECT run_id, tk, ck, min(seq) AS first_seq FROM early WHERE stage IS NULL GROUP BY ALL
)
SELECT e.run_id, e.seq, e.title, e.company, e.apply_link,
       coalesce(e.stage,
         CASE WHEN e.seq > fi.first_seq THEN 'duplicate'
              WHEN EXISTS (SELECT 1 FROM stored_jobs j WHERE lower(j.title) = lower(e.title)
                                                        AND lower(j.company) = lower(e.company)) THEN 'known'
              ELSE 'new' END) AS outcome
FROM early e
LEFT JOIN firsts fi ON fi.run_id = e.run_id AND fi.tk IS NOT DISTINCT FROM e.tk AND fi.ck IS NOT DISTINCT FROM e.ck
