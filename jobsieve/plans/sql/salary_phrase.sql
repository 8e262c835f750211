-- The pay phrase of each web result's snippet, by pattern order.
WITH p AS ({web_results}),
s AS (SELECT seq, lower(json_extract_string(it, '$.snippet')) AS s FROM p)
SELECT seq, coalesce(
  nullif(regexp_extract(s, '(\$[0-9,]+(?:\.[0-9]+)?k?\s*-\s*\$[0-9,]+(?:\.[0-9]+)?k?)', 1), ''),
  nullif(regexp_extract(s, '(\$[0-9,]+(?:\.[0-9]+)?k?\s*to\s*\$[0-9,]+(?:\.[0-9]+)?k?)', 1), ''),
  nullif(regexp_extract(s, '(\$[0-9,]+(?:\.[0-9]+)?k?\s*(?:/|per)\s*(?:hour|hr|year|yr|month))', 1), ''),
  nullif(regexp_extract(s, 'salary:\s*(\$[0-9,]+(?:\.[0-9]+)?k?)', 1), ''),
  nullif(regexp_extract(s, 'pay:\s*(\$[0-9,]+(?:\.[0-9]+)?k?)', 1), '')) AS phrase
FROM s
