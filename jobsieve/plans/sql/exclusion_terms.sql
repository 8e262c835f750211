-- Distinct employer exclusion terms: static list plus active exclusion names and parents.
SELECT DISTINCT term FROM (
  SELECT lower(term) AS term FROM screen_rules WHERE ruleset = 'blocked_employers'
  UNION ALL SELECT lower(company_name) FROM exclusions WHERE is_active
  UNION ALL SELECT lower(parent_company) FROM exclusions
            WHERE is_active AND parent_company IS NOT NULL AND parent_company <> ''
) WHERE term IS NOT NULL
