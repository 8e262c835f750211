-- Board postings screened for titles, employers, senior-living sites and
-- hourly pay, with later copies of a posting marked as duplicates.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, search_location, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'board' AND status = 201),
a AS (SELECT *, CASE WHEN json_type(b, '$.returnvalue.data') = 'ARRAY' THEN json_extract(b, '$.returnvalue.data') END AS a FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT search_term, search_location, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
p AS (
  SELECT seq, search_term, search_location,
    coalesce(nullif(json_extract_string(it, '$.title'), ''), 'No title') AS title,
    coalesce(nullif(json_extract_string(it, '$.companyName'), ''), nullif(json_extract_string(it, '$.company'), ''), 'Company not specified') AS company,
    coalesce(nullif(json_extract_string(it, '$.salary.salaryText'), ''), nullif(json_extract_string(it, '$.salaryText'), '')) AS txt,
    contains(lower(coalesce(json_extract_string(it, '$.companyUrl'), '')), 'seniorliving')
      OR (json_type(it, '$.companyLinks') = 'OBJECT'
          AND len(list_filter(CAST(json_extract_string(it, '$.companyLinks.*') AS VARCHAR[]), lambda v: contains(lower(v), 'seniorliving'))) > 0) AS site
  FROM t),
bt AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'blocked_titles'),
be AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'blocked_employers'),
m AS (
  SELECT p.*,
    (SELECT term FROM bt WHERE contains(lower(p.title), bt.term) ORDER BY priority, length(term), term LIMIT 1) AS mt,
    (SELECT term FROM be WHERE contains(lower(p.company), be.term) ORDER BY priority, length(term), term LIMIT 1) AS me
  FROM p),
e AS (
  SELECT m.*,
    CASE WHEN mt IS NOT NULL THEN 'excluded_title' WHEN me IS NOT NULL THEN 'excluded_employer'
         WHEN site THEN 'excluded_site'
         WHEN contains(lower(coalesce(txt, '')), 'hour') OR contains(lower(coalesce(txt, '')), '/hr') THEN 'hourly' END AS early,
    lower(regexp_replace(title, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS tk,
    lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS ck
  FROM m),
f AS (SELECT tk, ck, min(seq) AS first_seq FROM e WHERE early IS NULL GROUP BY ALL)
SELECT e.seq, e.search_term, e.search_location, e.title, e.company,
  coalesce(e.early, CASE WHEN e.seq > f.first_seq THEN 'duplicate' ELSE 'kept' END) AS outcome,
  coalesce(e.mt, e.me) AS reason
FROM e LEFT JOIN f ON f.tk = e.tk AND f.ck = e.ck
