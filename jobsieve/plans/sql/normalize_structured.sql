-- Canonical structured postings with first-filled aliases and defaults.
WITH p AS ({structured_postings})
SELECT seq, title, company, location, apply_link, company_website, salary, salary_min, salary_max,
       CASE WHEN salary_min IS NOT NULL OR salary_max IS NOT NULL THEN 'year' END AS salary_period,
       'USD' AS salary_currency
FROM p
