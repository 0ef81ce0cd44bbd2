-- The first tier whose limits a row's demand_score and walkable gyms meet. Null is no limit.
SELECT arg_min(label, rank)
FROM (VALUES (1, 'High Opportunity', 450, 0, 2),
             (2, 'Medium Opportunity', 350, 0, 5),
             (3, 'Medium Opportunity', 550, 0, 8),
             (4, 'Saturated', NULL, 15, NULL),
             (5, 'Low Priority', NULL, 0, NULL))
     tiers (rank, label, min_demand, min_walkable, max_walkable)
WHERE (demand_score >= min_demand AND walkable BETWEEN min_walkable AND max_walkable) IS NOT FALSE
