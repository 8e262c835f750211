-- Landed pages flagged as block or challenge pages by the lowest-priority phrase they contain.
WITH r AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'interstitial_phrases')
SELECT page_id,
  (SELECT term FROM r WHERE contains(lower(html), r.term)
      OR contains(lower(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title>', 1)), r.term)
   ORDER BY priority, length(term), term LIMIT 1) IS NOT NULL AS blocked,
  (SELECT term FROM r WHERE contains(lower(html), r.term)
      OR contains(lower(regexp_extract(html, '(?is)<title[^>]*>(.*?)</title>', 1)), r.term)
   ORDER BY priority, length(term), term LIMIT 1) AS matched
FROM job_pages
