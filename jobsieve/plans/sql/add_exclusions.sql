-- Exclusions with the first change per (name, parent) added unless an active row covers it.
WITH c AS (
  SELECT * FROM (
    SELECT lower(company_name) AS kn, coalesce(lower(parent_company), '') AS kp, company_name, parent_company, reason,
           row_number() OVER (PARTITION BY lower(company_name), coalesce(lower(parent_company), '') ORDER BY changed_at, change_id) AS rn
    FROM exclusion_changes) WHERE rn = 1),
act AS (SELECT DISTINCT lower(company_name) AS kn, coalesce(lower(parent_company), '') AS kp FROM exclusions WHERE is_active)
SELECT id, company_name, parent_company, is_active, reason, false AS added FROM exclusions
UNION ALL
SELECT 'x' || md5(CAST(length(kn) AS VARCHAR) || ':' || kn || '|' || CAST(length(kp) AS VARCHAR) || ':' || kp || '|'),
       company_name, parent_company, true, reason, true
FROM c WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.kn = c.kn AND act.kp = c.kp)
