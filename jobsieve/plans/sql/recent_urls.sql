-- Distinct trimmed links added in the 15 days up to the latest added job.
WITH a AS (SELECT max(date_added) AS m FROM stored_jobs)
SELECT DISTINCT u AS url FROM (
  SELECT regexp_replace(url, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS u, date_added FROM stored_jobs
) s, a
WHERE s.date_added BETWEEN a.m - INTERVAL 15 DAY AND a.m AND u IS NOT NULL AND u <> ''
