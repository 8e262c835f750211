-- Employer of a web result from its source, domain or link host.
WITH p AS ({web_results}),
pay AS (SELECT list(term) AS words FROM screen_rules WHERE ruleset = 'pay_words'),
c AS (
  SELECT seq, [
      CASE WHEN NOT contains(lower(json_extract_string(it, '$.source')), 'search engine') THEN json_extract_string(it, '$.source') END,
      json_extract_string(it, '$.domain'),
      CASE WHEN json_extract_string(it, '$.link') IS NOT NULL THEN
        regexp_extract(CASE WHEN starts_with(lower(json_extract_string(it, '$.link')), 'http') THEN json_extract_string(it, '$.link')
                            ELSE 'http://' || json_extract_string(it, '$.link') END, '//([^/?#:]*)', 1) END] AS raw
  FROM p),
cl AS (
  SELECT seq, list_transform(raw, lambda x: regexp_replace(regexp_replace(lower(x), '^www\.', ''), '\.(com|org|net)$', '')) AS cands FROM c)
SELECT seq, list_filter(cands, lambda x: x IS NOT NULL AND length(x) > 2 AND NOT list_contains(pay.words, x))[1] AS employer
FROM cl, pay
