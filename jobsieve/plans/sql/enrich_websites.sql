-- Employer websites of stored jobs from search results, keeping every job.
WITH c AS (
  SELECT company, rank, link FROM website_candidates w
  WHERE rank BETWEEN 1 AND 5 AND link IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_domains' AND strpos(lower(w.link), r.term) > 0)),
best AS (SELECT company, arg_min(link, (rank, link)) AS website FROM c GROUP BY company),
j AS (
  SELECT id, company, parent_url,
    (parent_url IS NOT NULL AND EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_domains' AND strpos(lower(parent_url), r.term) > 0)) AS board_page,
    coalesce((parent_url IS NULL OR parent_url = ''
              OR EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_domains' AND strpos(lower(parent_url), r.term) > 0))
             AND length(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) > 3
             AND regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')
                 NOT IN ('Unknown Company', 'Company not specified', 'No company', 'Unknown')
             AND NOT starts_with(company, 'Excluded:'), false) AS needs
  FROM stored_jobs),
w AS (
  SELECT j.id, j.company,
    CASE WHEN NOT j.needs THEN j.parent_url
         ELSE coalesce(b.website, CASE WHEN j.board_page THEN j.parent_url END) END AS website
  FROM j LEFT JOIN best b ON b.company = j.company)
SELECT id, company, website, coalesce(website IS NOT NULL AND website <> '', false) AS found FROM w
