-- First sighting (earliest fetch, then seq) of each employer and title across feeds.
WITH p AS ({all_feed_postings}),
k AS (
  SELECT *, lower(regexp_replace(title, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS tk,
            lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS ck
  FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY tk, ck ORDER BY fetched_at, seq) AS rn,
             count(DISTINCT feed) OVER (PARTITION BY tk, ck) AS feeds FROM k)
SELECT seq, feed, title, company, CAST(feeds AS INTEGER) AS feeds FROM r WHERE rn = 1
