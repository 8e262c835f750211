-- Per logged run: outcome counts, duration and logged errors.
WITH o AS ({ingest_run}),
c AS (
  SELECT run_id, count(*) AS processed,
         count(*) FILTER (WHERE outcome = 'new') AS new,
         count(*) FILTER (WHERE outcome IN ('duplicate', 'known')) AS duplicate,
         count(*) FILTER (WHERE outcome IN ('seen_url', 'hourly', 'under_floor', 'excluded')) AS excluded
  FROM o GROUP BY run_id)
SELECT l.run_id, coalesce(c.processed, 0) AS processed, coalesce(c.new, 0) AS new,
       coalesce(c.duplicate, 0) AS duplicate, coalesce(c.excluded, 0) AS excluded,
       CAST(floor(epoch_us(l.ended_at) - epoch_us(l.started_at)) // 1000000 AS BIGINT) AS seconds,
       floor(CAST(floor(epoch_us(l.ended_at) - epoch_us(l.started_at)) // 1000000 AS BIGINT) / 6.0 + 0.5) / 10.0 AS minutes,
       CAST(coalesce(len(l.errors), 0) AS INTEGER) AS errors, l.succeeded
FROM run_log l LEFT JOIN c ON c.run_id = l.run_id
