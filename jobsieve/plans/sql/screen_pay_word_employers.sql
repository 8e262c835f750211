-- Stored jobs whose trimmed, lower employer is exactly a pay word.
SELECT id, company,
       coalesce(lower(regexp_replace(company, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x0B]+$', '', 'g'))
                IN (SELECT term FROM screen_rules WHERE ruleset = 'pay_words'), false) AS flagged
FROM stored_jobs
