-- The best rating that a row's walkable and reachable gyms earn.
SELECT arg_min(label, rank)
FROM (VALUES (1, 'Excellent', 3, 0), (2, 'Good', 1, 0), (3, 'Fair', 0, 2), (4, 'Poor', 0, 1),
             (5, 'Very Poor', 0, 0)) ratings (rank, label, min_walkable, min_reachable)
WHERE walkable >= min_walkable AND reachable >= min_reachable
