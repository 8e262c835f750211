-- Postings kept when no posting with the same link came earlier within 15 days.
WITH p AS ({structured_postings}),
l AS (
  SELECT seq, fetched_at,
    regexp_replace(apply_link, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS link
  FROM p)
SELECT seq, link, fetched_at FROM l
WHERE link = '' OR NOT EXISTS (
  SELECT 1 FROM l e
  WHERE e.link = l.link
    AND (e.fetched_at < l.fetched_at OR (e.fetched_at = l.fetched_at AND e.seq < l.seq))
    AND e.fetched_at >= l.fetched_at - INTERVAL 15 DAY)
