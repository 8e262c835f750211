-- Classified job-search postings per (term, reason), per reason and overall.
WITH c AS (SELECT coalesce(search_term, '') AS search_term, reason FROM ({jobs_serp_curated}) WHERE reason IS NOT NULL)
SELECT search_term, reason, count(*) AS count FROM c GROUP BY search_term, reason
UNION ALL SELECT NULL, reason, count(*) FROM c GROUP BY reason
UNION ALL SELECT NULL, NULL, count(*) FROM c
