-- Every stored job re-screened against title rules, employer rules and active exclusions.
WITH t AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'blocked_titles'),
e AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'blocked_employers'),
x AS (
  SELECT DISTINCT n FROM (
    SELECT lower(regexp_replace(company_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS n
    FROM exclusions WHERE is_active
    UNION ALL
    SELECT lower(regexp_replace(parent_company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g'))
    FROM exclusions WHERE is_active AND parent_company <> '')
  WHERE n <> ''),
m AS (
  SELECT j.id, j.title, j.company,
    (SELECT term FROM t WHERE contains(lower(j.title), t.term) ORDER BY priority, length(term), term LIMIT 1) AS mt,
    (SELECT term FROM e WHERE contains(lower(j.company), e.term) ORDER BY priority, length(term), term LIMIT 1) AS me,
    (SELECT n FROM x WHERE contains(lower(j.company), x.n) ORDER BY length(n), n LIMIT 1) AS mx
  FROM stored_jobs j)
SELECT id, title, company,
  CASE WHEN mt IS NOT NULL THEN 'blocked_title' WHEN me IS NOT NULL THEN 'blocked_employer'
       WHEN mx IS NOT NULL THEN 'excluded_company' END AS reason,
  coalesce(mt, me, mx) AS matched
FROM m
