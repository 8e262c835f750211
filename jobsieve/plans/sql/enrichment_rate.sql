-- Share of stored jobs that have an employer website after enrichment.
WITH e AS ({enrich_websites})
SELECT count(*) FILTER (WHERE found) AS found, count(*) FILTER (WHERE NOT found) AS not_found,
       CAST(CASE WHEN count(*) = 0 THEN 0 ELSE floor(100.0 * count(*) FILTER (WHERE found) / count(*) + 0.5) END AS INTEGER) AS percent
FROM e
