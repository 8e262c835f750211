-- Hiring activity per employer key in the structured feed.
WITH p AS ({structured_postings}),
k AS (
  SELECT *, regexp_replace(regexp_replace(translate(lower(company), '''‘’', ''), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+', ' ', 'g'), '^ | $', '', 'g') AS employer,
            lower(regexp_replace(title, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS tk
  FROM p)
SELECT employer, count(*) AS postings, count(DISTINCT job_key) AS jobs, count(DISTINCT tk) AS titles,
       max(salary_max) AS max_pay, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM k GROUP BY employer
