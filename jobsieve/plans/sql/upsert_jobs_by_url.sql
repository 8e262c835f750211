-- Jobs table after merging exported records keyed by trimmed url.
WITH b AS ({export_records}),
u AS (SELECT *, regexp_replace(url, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS ku
      FROM b WHERE url IS NOT NULL),
k AS (
  SELECT ku, title, company FROM (
    SELECT *, row_number() OVER (PARTITION BY ku ORDER BY file_name DESC, position DESC) AS rn FROM u) WHERE rn = 1),
s AS (SELECT *, regexp_replace(url, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS su FROM stored_jobs),
a AS (SELECT max(last_updated) AS t FROM stored_jobs)
SELECT s.id, s.url,
       CASE WHEN k.ku IS NOT NULL THEN k.title ELSE s.title END AS title,
       CASE WHEN k.ku IS NOT NULL THEN k.company ELSE s.company END AS company,
       s.date_added,
       CASE WHEN k.ku IS NOT NULL THEN a.t ELSE s.last_updated END AS last_updated,
       CASE WHEN k.ku IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM s CROSS JOIN a LEFT JOIN k ON k.ku = s.su
UNION ALL
SELECT 'j' || md5(CAST(length(k.ku) AS VARCHAR) || ':' || k.ku || '|'), k.ku, k.title, k.company, a.t, a.t, 'inserted'
FROM k CROSS JOIN a
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.su = k.ku)
