-- Exclusions after applying every edit in order; the last non-null value wins.
WITH ch AS (
  SELECT lower(regexp_replace(company_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS kn,
         coalesce(lower(parent_company), '') AS kp, is_active, reason, changed_at, change_id
  FROM exclusion_changes
), a AS (
  SELECT kn, kp, is_active FROM (
    SELECT *, row_number() OVER (PARTITION BY kn, kp ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch WHERE is_active IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT kn, kp, reason FROM (
    SELECT *, row_number() OVER (PARTITION BY kn, kp ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch WHERE reason IS NOT NULL) WHERE rn = 1
), m AS (
  SELECT kn, kp, max(changed_at) AS last_change FROM ch GROUP BY kn, kp
), e AS (
  SELECT *, lower(regexp_replace(company_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS kn,
         coalesce(lower(parent_company), '') AS kp FROM exclusions
)
SELECT e.id, e.company_name, coalesce(a.is_active, e.is_active) AS is_active,
       coalesce(r.reason, e.reason) AS reason, coalesce(m.last_change, e.updated_at) AS updated_at
FROM e LEFT JOIN a ON a.kn = e.kn AND a.kp = e.kp
       LEFT JOIN r ON r.kn = e.kn AND r.kp = e.kp
       LEFT JOIN m ON m.kn = e.kn AND m.kp = e.kp
