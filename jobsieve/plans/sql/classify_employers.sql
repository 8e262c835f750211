-- Exclusion class of every distinct stored employer from the tiered rules.
WITH c AS (
  SELECT company, lower(company) AS low,
         regexp_replace(regexp_replace(translate(lower(company), '''‘’', ''), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+', ' ', 'g'), '^ | $', '', 'g') AS key
  FROM (SELECT DISTINCT company FROM stored_jobs)),
r AS (SELECT priority, term, mode, normalize, reason FROM screen_rules WHERE ruleset = 'employer_tiers'),
hit AS (
  SELECT c.company, r.priority, r.term, r.reason
  FROM c JOIN r ON
    (CASE r.mode
       WHEN 'word' THEN contains(' ' || c.low || ' ', ' ' || r.term || ' ')
       WHEN 'exact' THEN regexp_replace(c.low, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') = r.term
       ELSE contains(c.low, r.term) END)
    OR (r.normalize AND CASE r.mode
       WHEN 'word' THEN contains(' ' || c.key || ' ', ' ' || r.term || ' ')
       WHEN 'exact' THEN c.key = r.term
       ELSE contains(c.key, r.term) END)
  WHERE c.company <> 'Unknown Company'),
best AS (SELECT company, arg_min(reason, (priority, length(term), term)) AS reason,
                arg_min(term, (priority, length(term), term)) AS matched FROM hit GROUP BY company)
SELECT c.company, best.reason, best.matched FROM c LEFT JOIN best USING (company)
