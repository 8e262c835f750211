-- Comparison key of every distinct stored employer name.
SELECT company,
       regexp_replace(regexp_replace(translate(lower(company), '''‘’', ''), '[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+', ' ', 'g'),
                      '^ | $', '', 'g') AS key
FROM (SELECT DISTINCT company FROM stored_jobs)
