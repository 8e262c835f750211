-- Days each run must fetch: since the latest earlier successful run, clamped to 1..14.
WITH r AS (
  SELECT run_id, started_at,
    (SELECT p.started_at FROM run_log p
     WHERE p.succeeded AND (p.started_at < r.started_at OR (p.started_at = r.started_at AND p.run_id < r.run_id))
     ORDER BY p.started_at DESC, p.run_id DESC LIMIT 1) AS prev
  FROM run_log r),
d AS (
  SELECT run_id, CASE WHEN prev IS NULL THEN 3
    ELSE least(14, greatest(1, CAST(ceil((epoch_us(started_at) - epoch_us(prev)) / 86400000000.0) AS INTEGER))) END AS days
  FROM r)
SELECT run_id, CAST(days AS INTEGER) AS days,
  CAST(CASE WHEN days <= 2 THEN 1 WHEN days <= 5 THEN 3 WHEN days <= 10 THEN 7 ELSE 14 END AS INTEGER) AS snapped
FROM d
