-- Website candidates flagged when the lower link contains a blocked domain.
SELECT company, rank, link, matched IS NOT NULL AS blocked, matched FROM (
  SELECT w.*, (SELECT r.term FROM screen_rules r
               WHERE r.ruleset = 'blocked_domains' AND strpos(lower(w.link), r.term) > 0
               ORDER BY r.priority, length(r.term), r.term LIMIT 1) AS matched
  FROM website_candidates w
)
