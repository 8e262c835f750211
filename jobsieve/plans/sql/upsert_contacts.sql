-- Contacts table after merging candidates found for stored jobs, one row per (job, address).
WITH b AS (
  SELECT j.id AS job_id, c.email, c.company, c.first_name, c.last_name,
    nullif(regexp_replace(concat_ws(' ', c.first_name, c.last_name), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g'), '') AS name,
    c.position AS title
  FROM contact_candidates c JOIN stored_jobs j ON lower(j.domain) = lower(c.domain)
  WHERE c.email IS NOT NULL AND c.email <> '' AND c.domain IS NOT NULL AND c.domain <> '' AND j.domain IS NOT NULL AND j.domain <> ''),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, email
                                 ORDER BY company DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST,
                                          last_name DESC NULLS LAST, name DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM b) WHERE rn = 1),
a AS (SELECT max(last_updated) AS t FROM stored_contacts)
SELECT s.id, s.job_id, s.email,
       CASE WHEN k.job_id IS NOT NULL THEN k.name ELSE s.name END AS name,
       CASE WHEN k.job_id IS NOT NULL THEN k.title ELSE s.title END AS title,
       CASE WHEN k.job_id IS NOT NULL THEN a.t ELSE s.last_updated END AS last_updated,
       CASE WHEN k.job_id IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS action
FROM stored_contacts s CROSS JOIN a LEFT JOIN k ON k.job_id = s.job_id AND k.email = s.email
UNION ALL
SELECT 'c' || md5(CAST(length(k.job_id) AS VARCHAR) || ':' || k.job_id || '|' || CAST(length(k.email) AS VARCHAR) || ':' || k.email || '|'),
       k.job_id, k.email, k.name, k.title, a.t, 'inserted'
FROM k CROSS JOIN a
WHERE NOT EXISTS (SELECT 1 FROM stored_contacts s WHERE s.job_id = k.job_id AND s.email = k.email)
