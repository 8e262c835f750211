-- Every structured item with its search, ranked by seq.
WITH p AS ({structured_postings})
SELECT row_number() OVER (ORDER BY seq) AS pos, seq, search_term, search_location FROM p
