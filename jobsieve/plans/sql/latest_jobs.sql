-- The five newest jobs and contacts (ties: larger id first).
SELECT * FROM (
  SELECT 'jobs' AS table_name, CAST(row_number() OVER (ORDER BY date_added DESC, id DESC) AS INTEGER) AS pos,
         id, title AS name, date_added FROM stored_jobs)
WHERE pos <= 5
UNION ALL
SELECT * FROM (
  SELECT 'contacts' AS table_name, CAST(row_number() OVER (ORDER BY date_added DESC, id DESC) AS INTEGER) AS pos,
         id, email AS name, date_added FROM stored_contacts)
WHERE pos <= 5
