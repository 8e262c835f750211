-- Whether each stored job needs an employer website look-up.
SELECT id, company,
  coalesce((parent_url IS NULL OR parent_url = ''
            OR EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_domains'
                       AND strpos(lower(parent_url), r.term) > 0))
           AND length(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) > 3
           AND regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')
               NOT IN ('Unknown Company', 'Company not specified', 'No company', 'Unknown')
           AND NOT starts_with(company, 'Excluded:'), false) AS needs
FROM stored_jobs
