-- Bare domain of every website candidate's link.
SELECT company, rank, link,
       CASE WHEN link IS NOT NULL AND h <> '' THEN h END AS domain
FROM (
  SELECT *,
         regexp_replace(lower(regexp_extract(
             CASE WHEN starts_with(lower(link), 'http') THEN link ELSE 'http://' || link END,
             '//([^/?#:]*)', 1)), '^www\.', '') AS h
  FROM website_candidates
)
