-- Structured postings meeting the default search: wanted title, no blocked
-- title or employer, country US, direct employer.
WITH p AS ({structured_postings})
SELECT seq, title, company, json_extract_string(it, '$.country') AS country FROM p
WHERE EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'wanted_titles' AND contains(lower(p.title), r.term))
  AND NOT EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_titles' AND contains(lower(p.title), r.term))
  AND NOT EXISTS (SELECT 1 FROM screen_rules r WHERE r.ruleset = 'blocked_employers' AND contains(lower(p.company), r.term))
  AND json_extract_string(it, '$.country') IN ('US')
  AND json_extract_string(it, '$.company_type') = 'direct_employer'
