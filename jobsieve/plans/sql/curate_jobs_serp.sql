-- Job-search postings: known flag, employer class and seniority of the others.
SELECT seq, title, company, known, reason, seniority FROM ({jobs_serp_curated})
