-- Contact name, title and address of each job's first contact, '' without one.
WITH f AS (
  SELECT job_id, name, title, email FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY date_added, id) AS rn
    FROM stored_contacts WHERE job_id IS NOT NULL) WHERE rn = 1
)
SELECT j.id,
       CASE WHEN f.job_id IS NULL THEN '' ELSE coalesce(regexp_replace(f.name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g'), '') END AS contact_name,
       CASE WHEN f.job_id IS NULL THEN '' ELSE coalesce(f.title, '') END AS contact_title,
       CASE WHEN f.job_id IS NULL THEN '' ELSE coalesce(f.email, '') END AS email
FROM stored_jobs j LEFT JOIN f ON f.job_id = j.id
