-- Web results whose headline or snippet advertises hourly pay.
WITH p AS ({web_results}),
t AS (SELECT seq, lower(coalesce(json_extract_string(it, '$.title'), '') || ' ' || coalesce(json_extract_string(it, '$.snippet'), '')) AS t FROM p)
SELECT seq, contains(t, 'per hour') OR contains(t, '/hour') OR contains(t, '/hr')
            OR regexp_matches(t, '\bhour(ly)?\s*(rate|wage|pay)') AS hourly
FROM t
