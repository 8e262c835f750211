-- Share of postings per feed that repeat an earlier posting of the same employer and title.
WITH p AS ({all_feed_postings}),
k AS (
  SELECT feed, lower(regexp_replace(title, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS tk,
               lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS ck
  FROM p)
SELECT feed, count(*) AS postings, count(DISTINCT (tk, ck)) AS distinct_keys,
       1 - count(DISTINCT (tk, ck)) / count(*) AS rate
FROM k GROUP BY feed
