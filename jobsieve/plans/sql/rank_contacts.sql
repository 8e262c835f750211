-- Domain contact candidates ranked per lower domain.
WITH pr AS (SELECT priority, term, CAST(reason AS INTEGER) AS tier FROM screen_rules WHERE ruleset = 'contact_priority'),
gm AS (SELECT list(term) AS boxes FROM screen_rules WHERE ruleset = 'generic_mailboxes'),
c AS (
  SELECT lower(domain) AS domain, email, confidence,
    CASE WHEN position IS NULL THEN 999
         ELSE coalesce((SELECT tier FROM pr WHERE contains(lower(c.position), pr.term) ORDER BY priority LIMIT 1), 100) END AS priority,
    list_contains(gm.boxes, lower(split_part(email, '@', 1))) AS generic
  FROM contact_candidates c, gm
  WHERE lookup = 'domain' AND email IS NOT NULL AND email <> '')
SELECT domain,
  CAST(row_number() OVER (PARTITION BY domain ORDER BY priority, coalesce(confidence, 0) DESC, generic, lower(email), email) AS INTEGER) AS rank,
  email, CAST(priority AS INTEGER) AS priority, generic
FROM c
