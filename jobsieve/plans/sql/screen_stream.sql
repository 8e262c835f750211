-- Postings screened against the exclusion list as it stood at their fetch time.
WITH p AS ({structured_postings}),
ch AS (
  SELECT lower(regexp_replace(company_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS kn,
         coalesce(lower(parent_company), '') AS kp, is_active, changed_at, change_id
  FROM exclusion_changes),
e AS (
  SELECT lower(regexp_replace(company_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS kn,
         coalesce(lower(parent_company), '') AS kp, is_active, created_at
  FROM exclusions),
act AS (
  SELECT p.seq, e.kn,
    coalesce((SELECT c.is_active FROM ch c
              WHERE c.kn = e.kn AND c.kp = e.kp AND c.is_active IS NOT NULL AND c.changed_at <= p.fetched_at
              ORDER BY c.changed_at DESC, c.change_id DESC LIMIT 1), e.is_active, false) AS active
  FROM p JOIN e ON e.created_at <= p.fetched_at AND e.kn <> '' AND contains(lower(p.company), e.kn)),
best AS (SELECT seq, min_by(kn, (length(kn), kn)) AS matched FROM act WHERE active GROUP BY seq)
SELECT p.seq, p.company, best.matched IS NOT NULL AS excluded, best.matched
FROM p LEFT JOIN best USING (seq)
