-- Employer revenue and headcount text of board postings as one size string.
WITH p AS ({board_items}),
t AS (
  SELECT seq,
    regexp_replace(json_extract_string(it, '$.companyRevenue'), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS rev,
    regexp_replace(json_extract_string(it, '$.companyNumEmployees'), '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g') AS emp
  FROM p)
SELECT seq, concat_ws(' ', nullif(rev, ''), nullif(emp, '')) AS size FROM t
