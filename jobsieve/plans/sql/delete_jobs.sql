-- Contacts left after deleting the jobs of active exclusions.
WITH d AS (
  SELECT id FROM stored_jobs
  WHERE lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) IN (
    SELECT lower(regexp_replace(company_name, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) FROM exclusions WHERE is_active)
)
SELECT id, job_id, email FROM stored_contacts
WHERE job_id IS NULL OR job_id NOT IN (SELECT id FROM d)
