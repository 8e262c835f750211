-- Per run with structured responses: items and the stage each was lost at.
WITH o AS ({ingest_run}),
runs AS (SELECT DISTINCT run_id FROM feed_responses WHERE feed = 'structured')
SELECT r.run_id,
       count(o.seq) AS collected,
       count(o.seq) FILTER (WHERE outcome = 'seen_url') AS seen_url,
       count(o.seq) FILTER (WHERE outcome = 'hourly') AS hourly,
       count(o.seq) FILTER (WHERE outcome = 'under_floor') AS under_floor,
       count(o.seq) FILTER (WHERE outcome = 'excluded') AS excluded,
       count(o.seq) FILTER (WHERE outcome = 'duplicate') AS duplicate,
       count(o.seq) FILTER (WHERE outcome = 'known') AS known,
       count(o.seq) FILTER (WHERE outcome = 'new') AS new
FROM runs r LEFT JOIN o ON o.run_id = r.run_id
GROUP BY r.run_id
