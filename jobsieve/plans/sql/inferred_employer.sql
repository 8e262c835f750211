-- Employer of job-search postings: the feed's, else inferred from the title or
-- description, refusing pay words; 'Unknown Company' otherwise.
WITH pay AS (SELECT list(term) AS words FROM screen_rules WHERE ruleset = 'pay_words'),
r AS (
  SELECT DISTINCT response_seq, body AS b
  FROM feed_responses WHERE feed = 'jobs_serp' AND status BETWEEN 200 AND 299 AND json_valid(body)),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a
      FROM r WHERE coalesce(json_type(b, '$.error'), 'NULL') = 'NULL'),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
c AS (
  SELECT seq, json_extract_string(it, '$.company_name') AS company,
    regexp_replace(CASE WHEN contains(json_extract_string(it, '$.title'), ' - ')
                        THEN split_part(json_extract_string(it, '$.title'), ' - ', 1) END,
                   '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS from_title,
    regexp_replace(nullif(regexp_extract(coalesce(json_extract_string(it, '$.description'), ''),
                                         '(?i)(?:at|with|for|join)\s+([\p{L}\p{N}_\s&'']+?)(?: in|[.!,])', 1), ''),
                   '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS from_text
  FROM t)
SELECT seq,
  CASE WHEN company IS NOT NULL AND company <> '' THEN company
       ELSE coalesce(CASE WHEN NOT list_contains(pay.words, lower(from_title)) THEN from_title END,
                     CASE WHEN NOT list_contains(pay.words, lower(from_text)) THEN from_text END,
                     'Unknown Company') END AS employer
FROM c, pay
