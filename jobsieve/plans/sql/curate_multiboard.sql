-- Multiboard postings screened for titles, employer industries, hourly pay and the pay floor.
WITH r AS (
  SELECT DISTINCT response_seq, search_term, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS b
  FROM feed_responses WHERE feed = 'multiboard' AND status BETWEEN 200 AND 299),
a AS (SELECT *, CASE WHEN json_type(b, '$.jobs') = 'ARRAY' THEN json_extract(b, '$.jobs') END AS a FROM r),
i AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL),
t AS (SELECT search_term, response_seq * 100000 + pos AS seq, json_extract(a, '$[' || pos || ']') AS it FROM i),
p AS (
  SELECT seq, search_term,
    coalesce(nullif(json_extract_string(it, '$.title'), ''), 'No title') AS title,
    coalesce(nullif(json_extract_string(it, '$.company'), ''), 'No company') AS company,
    json_extract_string(it, '$.salary') AS salary
  FROM t),
q AS (SELECT *, CAST(nullif(replace(regexp_extract(salary, '[0-9,]*[0-9][0-9,]*'), ',', ''), '') AS DOUBLE) AS salary_min FROM p),
bt AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'blocked_titles'),
it AS (SELECT priority, term FROM screen_rules WHERE ruleset = 'industry_tiers'),
m AS (
  SELECT q.*,
    (SELECT term FROM bt WHERE contains(lower(q.title), bt.term) ORDER BY priority, length(term), term LIMIT 1) AS mt,
    CASE WHEN q.company <> 'No company' THEN
      (SELECT term FROM it WHERE contains(lower(q.company), it.term) ORDER BY priority, length(term), term LIMIT 1) END AS mi
  FROM q)
SELECT seq, search_term, title, company, salary_min,
  CASE WHEN mt IS NOT NULL THEN 'excluded_title' WHEN mi IS NOT NULL THEN 'excluded_industry'
       WHEN contains(lower(coalesce(salary, '')), 'hour') OR contains(lower(coalesce(salary, '')), '/hr') THEN 'hourly'
       WHEN salary_min < 55000 THEN 'under_floor' ELSE 'kept' END AS outcome,
  coalesce(mt, mi) AS reason
FROM m
