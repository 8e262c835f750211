-- Seniority of each stored job from its title keywords.
SELECT id,
  CASE
    WHEN strpos(t, 'executive chef') > 0 OR strpos(t, 'head chef') > 0
      OR strpos(t, 'chef de cuisine') > 0 OR strpos(t, 'culinary director') > 0 THEN 'executive'
    WHEN strpos(t, 'senior') > 0 OR strpos(t, 'sr.') > 0 OR strpos(t, 'lead') > 0
      OR strpos(t, 'sous chef') > 0 THEN 'senior'
    WHEN strpos(t, 'junior') > 0 OR strpos(t, 'jr.') > 0 OR strpos(t, 'entry') > 0
      OR strpos(t, 'trainee') > 0 OR strpos(t, 'apprentice') > 0 OR strpos(t, 'commis') > 0 THEN 'entry'
    ELSE 'mid' END AS seniority
FROM (SELECT id, coalesce(lower(title), '') AS t FROM stored_jobs)
