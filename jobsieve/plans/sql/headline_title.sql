-- Job title of a web-result headline: text before the first preferred separator.
WITH p AS ({web_results}),
h AS (SELECT seq, json_extract_string(it, '$.title') AS h FROM p),
c AS (
  SELECT seq, CASE
      WHEN contains(h, '|') THEN split_part(h, '|', 1)
      WHEN contains(h, '-') THEN split_part(h, '-', 1)
      WHEN contains(h, '@') THEN split_part(h, '@', 1)
      WHEN contains(h, ',') THEN split_part(h, ',', 1)
      WHEN regexp_matches(h, '(?is)^.*? (at|with|for) ') THEN regexp_extract(h, '(?is)^(.*?) (?:at|with|for) ', 1)
      ELSE h END AS t
  FROM h),
t AS (SELECT seq, regexp_replace(t, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS t FROM c)
SELECT seq, CASE WHEN t IS NULL OR t = '' THEN 'Unknown Position' ELSE t END AS title FROM t
