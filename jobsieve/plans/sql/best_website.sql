-- Each employer's first clean result among its top five.
WITH c AS (
  SELECT company, rank, link FROM website_candidates w
  WHERE rank BETWEEN 1 AND 5 AND link IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_domains'
                    AND strpos(lower(w.link), r.term) > 0)
), b AS (
  SELECT company, rank, link, row_number() OVER (PARTITION BY company ORDER BY rank, link) AS rn FROM c
)
SELECT d.company, b.link AS website, b.rank
FROM (SELECT DISTINCT company FROM website_candidates) d
LEFT JOIN b ON b.company = d.company AND b.rn = 1
