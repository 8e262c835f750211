-- New stored jobs per UTC day, distinct employers and jobs without a link.
SELECT CAST(date_added AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS jobs,
       count(DISTINCT lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g'))) AS employers,
       count(*) FILTER (WHERE url IS NULL OR regexp_replace(url, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') = '') AS no_url
FROM stored_jobs GROUP BY 1
