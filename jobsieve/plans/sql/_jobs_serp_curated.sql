-- Job-search postings: known flag, employer class and seniority of the others.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, body AS b
  FROM feed_responses WHERE feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND json_valid(body)),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a
      FROM r WHERE coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT search_term, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
p AS (
  SELECT seq, search_term,
    coalesce(nullif(json_extract_string(it, '$.title'), ''), 'Unknown Title') AS title,
    coalesce(nullif(json_extract_string(it, '$.company_name'), ''), 'Unknown Company') AS company
  FROM t),
k AS (
  SELECT p.*, lower(company) AS low,
    regexp_replace(regexp_replace(translate(lower(company), '''‘’', ''), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+', ' ', 'g'), '^ | $', '', 'g') AS key,
    EXISTS (SELECT 1 FROM stored_jobs j WHERE lower(j.title) = lower(p.title) AND lower(j.company) = lower(p.company)) AS known
  FROM p),
r2 AS (SELECT priority, term, mode, normalize, reason FROM screen_rules WHERE ruleset = 'employer_tiers'),
c AS (
  SELECT k.*,
    CASE WHEN company <> 'Unknown Company' THEN (
      SELECT reason FROM r2 WHERE
        (CASE r2.mode WHEN 'word' THEN contains(' ' || k.low || ' ', ' ' || r2.term || ' ')
                      WHEN 'exact' THEN regexp_replace(k.low, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') = r2.term
                      ELSE contains(k.low, r2.term) END)
        OR (r2.normalize AND CASE r2.mode WHEN 'word' THEN contains(' ' || k.key || ' ', ' ' || r2.term || ' ')
                                          WHEN 'exact' THEN k.key = r2.term
                                          ELSE contains(k.key, r2.term) END)
      ORDER BY priority, length(term), term LIMIT 1) END AS cls,
    CASE WHEN contains(lower(title), 'executive chef') OR contains(lower(title), 'head chef')
              OR contains(lower(title), 'chef de cuisine') OR contains(lower(title), 'culinary director') THEN 'executive'
         WHEN contains(lower(title), 'senior') OR contains(lower(title), 'sr.') OR contains(lower(title), 'lead')
              OR contains(lower(title), 'sous chef') THEN 'senior'
         WHEN contains(lower(title), 'junior') OR contains(lower(title), 'jr.') OR contains(lower(title), 'entry')
              OR contains(lower(title), 'trainee') OR contains(lower(title), 'apprentice') OR contains(lower(title), 'commis') THEN 'entry'
         ELSE 'mid' END AS sen
  FROM k)
SELECT seq, search_term, title, company, known,
       CASE WHEN NOT known THEN cls END AS reason, CASE WHEN NOT known THEN sen END AS seniority
FROM c
