-- First posting (lowest seq) per lower-cased, edge-trimmed (company, title).
WITH p AS ({structured_postings}),
k AS (
  SELECT *, lower(regexp_replace(title, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS tk,
            lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g')) AS ck
  FROM p)
SELECT seq, title, company, location FROM k
WHERE seq = (SELECT min(seq) FROM k k2 WHERE k2.tk = k.tk AND k2.ck = k.ck)
