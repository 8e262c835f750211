-- Postings whose trimmed link is not a link stored in the 15 days up to the
-- latest fetch; postings without a link stay.
WITH p AS ({structured_postings}),
a AS (SELECT max(fetched_at) AS m FROM feed_responses),
recent AS (
  SELECT DISTINCT u FROM (
    SELECT regexp_replace(url, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS u, date_added
    FROM stored_jobs) s, a
  WHERE s.date_added BETWEEN a.m - INTERVAL 15 DAY AND a.m AND u <> ''),
l AS (
  SELECT seq, regexp_replace(apply_link, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS t, apply_link
  FROM p)
SELECT seq, apply_link FROM l WHERE t = '' OR t NOT IN (SELECT u FROM recent)
