-- Ranked contacts of each stored job: its domain's candidates, else the
-- employer's by-company candidates; one row per distinct lower address.
WITH pr AS (SELECT priority, term, CAST(reason AS INTEGER) AS tier FROM screen_rules WHERE ruleset = 'contact_priority'),
gm AS (SELECT list(term) AS boxes FROM screen_rules WHERE ruleset = 'generic_mailboxes'),
c AS (
  SELECT lookup, company, lower(domain) AS dom, email, confidence, position, first_name, last_name,
    CASE WHEN position IS NULL THEN 999
         ELSE coalesce((SELECT tier FROM pr WHERE contains(lower(c.position), pr.term) ORDER BY priority LIMIT 1), 100) END AS priority,
    list_contains(gm.boxes, lower(split_part(email, '@', 1))) AS generic
  FROM contact_candidates c, gm WHERE email IS NOT NULL AND email <> ''),
j AS (SELECT id AS job_id, company, lower(domain) AS dom FROM stored_jobs WHERE domain IS NOT NULL AND domain <> ''),
hit AS (
  SELECT j.job_id, c.* FROM j JOIN c ON c.lookup = 'domain' AND c.dom = j.dom
  UNION ALL
  SELECT j.job_id, c.* FROM j JOIN c ON c.lookup = 'company' AND c.company = j.company
  WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.lookup = 'domain' AND c2.dom = j.dom)),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, lower(email)
                                 ORDER BY priority, coalesce(confidence, 0) DESC, generic, position, first_name, last_name, email) AS rn
    FROM hit) WHERE rn = 1)
SELECT job_id, email, CAST(priority AS INTEGER) AS priority, generic,
  CAST(row_number() OVER (PARTITION BY job_id ORDER BY priority, coalesce(confidence, 0) DESC, generic, lower(email), email) AS INTEGER) AS rank
FROM best
