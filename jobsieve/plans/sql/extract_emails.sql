-- Contact addresses in board descriptions, minus no-reply and support boxes.
WITH p AS ({board_items}),
f AS (
  SELECT seq, list_filter(regexp_extract_all(coalesce(json_extract_string(it, '$.description'), ''),
                          '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}'),
                          lambda e: NOT (contains(lower(e), 'noreply') OR contains(lower(e), 'no-reply')
                                         OR contains(lower(e), 'donotreply') OR contains(lower(e), 'support')
                                         OR contains(lower(e), 'help'))) AS found
  FROM p),
d AS (SELECT seq, list_filter(found, lambda e, i: list_position(found, e) = i) AS emails FROM f)
SELECT seq, CAST(pos AS INTEGER) AS pos, emails[pos] AS email
FROM (SELECT seq, emails, unnest(range(1, len(emails) + 1)) AS pos FROM d)
