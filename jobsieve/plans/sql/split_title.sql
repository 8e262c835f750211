-- 'Title - Employer' headlines split at the first ' - '.
WITH p AS ({web_results}),
h AS (SELECT seq, json_extract_string(it, '$.title') AS h FROM p)
SELECT seq,
  regexp_replace(CASE WHEN contains(h, ' - ') THEN split_part(h, ' - ', 1) ELSE h END, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS title,
  regexp_replace(CASE WHEN contains(h, ' - ') THEN substr(h, strpos(h, ' - ') + 3) END, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS employer
FROM h
