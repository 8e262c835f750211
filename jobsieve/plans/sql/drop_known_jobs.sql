-- Postings whose lower-cased, untrimmed (title, company) is not in the history.
WITH p AS ({structured_postings})
SELECT seq, title, company FROM p
WHERE NOT EXISTS (SELECT 1 FROM stored_jobs j WHERE lower(j.title) = lower(p.title) AND lower(j.company) = lower(p.company))
