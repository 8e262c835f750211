-- Output record of each structured posting; pay text is parsed only when the
-- feed gives no numeric pay.
WITH p AS ({structured_postings}),
a AS (
  SELECT *,
    list_transform(regexp_extract_all(coalesce(salary, ''), '[0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?'),
                   lambda x: TRY_CAST(replace(x, ',', '') AS DOUBLE)) AS amts,
    regexp_replace(lower(regexp_extract(
        CASE WHEN starts_with(lower(company_website), 'http') THEN company_website ELSE 'http://' || company_website END,
        '//([^/?#:]*)', 1)), '^www\.', '') AS host
  FROM p)
SELECT seq, title, company,
  CASE WHEN salary_min IS NULL AND salary_max IS NULL THEN CASE WHEN len(amts) > 0 THEN list_min(amts) END ELSE salary_min END AS salary_min,
  CASE WHEN salary_min IS NULL AND salary_max IS NULL THEN CASE WHEN len(amts) > 0 THEN list_max(amts) END ELSE salary_max END AS salary_max,
  CASE WHEN salary_min IS NULL AND salary_max IS NULL THEN
         CASE WHEN len(amts) > 0 THEN
           CASE WHEN strpos(lower(salary), 'hour') > 0 OR strpos(lower(salary), 'hr') > 0 THEN 'hour'
                WHEN strpos(lower(salary), 'mo') > 0 THEN 'month'
                WHEN strpos(lower(salary), 'week') > 0 OR strpos(lower(salary), 'wk') > 0 THEN 'week'
                ELSE 'year' END END
       ELSE 'year' END AS salary_period,
  CASE WHEN company_website IS NOT NULL AND host <> '' THEN host ELSE '' END AS company_domain,
  coalesce(CASE WHEN json_type(it, '$.skills') = 'ARRAY' THEN CAST(json_extract_string(it, '$.skills[*]') AS VARCHAR[]) END, []) AS skills,
  CASE WHEN apply_link <> '' THEN [{'link': apply_link, 'source': 'structured'}] ELSE [] END AS apply_links,
  coalesce(job_key, '') AS job_id,
  coalesce(nullif(json_extract_string(it, '$.seniority'), ''), nullif(json_extract_string(it, '$.experience_level'), ''), '') AS experience_level
FROM a
