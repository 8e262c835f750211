-- Active exclusions in total and by reason pattern.
SELECT count(*) AS total,
       count(*) FILTER (WHERE contains(reason, 'Fast food')) AS fast_food,
       count(*) FILTER (WHERE contains(reason, 'Budget hotel')) AS budget_hotels,
       count(*) - count(*) FILTER (WHERE contains(reason, 'Fast food'))
                - count(*) FILTER (WHERE contains(reason, 'Budget hotel')) AS other
FROM exclusions WHERE is_active
