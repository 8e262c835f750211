-- Shared and exclusive postings of the two most frequent structured search terms.
WITH p AS ({structured_postings}),
terms AS (
  SELECT search_term, row_number() OVER (ORDER BY count(*) DESC, search_term) AS k
  FROM (SELECT DISTINCT response_seq, search_term FROM feed_responses WHERE feed = 'structured' AND search_term IS NOT NULL)
  GROUP BY search_term),
ab AS (SELECT max(search_term) FILTER (WHERE k = 1) AS a, max(search_term) FILTER (WHERE k = 2) AS b FROM terms),
keyed AS (SELECT p.search_term, coalesce(job_key, apply_link) AS key FROM p),
sa AS (SELECT key FROM keyed, ab WHERE search_term = ab.a),
sb AS (SELECT key FROM keyed, ab WHERE search_term = ab.b)
SELECT ab.a AS term_a, ab.b AS term_b,
       (SELECT count(DISTINCT key) FROM sa WHERE key IN (SELECT key FROM sb)) AS shared,
       (SELECT count(*) FROM sa WHERE key IS NULL OR key NOT IN (SELECT key FROM sb WHERE key IS NOT NULL)) AS only_a,
       (SELECT count(*) FROM sb WHERE key IS NULL OR key NOT IN (SELECT key FROM sa WHERE key IS NOT NULL)) AS only_b,
       (SELECT count(DISTINCT key) FROM sa WHERE key IN (SELECT key FROM sb))
       + (SELECT count(*) FROM sa WHERE key IS NULL OR key NOT IN (SELECT key FROM sb WHERE key IS NOT NULL))
       + (SELECT count(*) FROM sb WHERE key IS NULL OR key NOT IN (SELECT key FROM sa WHERE key IS NOT NULL)) AS total
FROM ab
