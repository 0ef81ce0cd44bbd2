SELECT census_block_group,
       CASE WHEN o.census_block_group IS NULL THEN 'added'
            WHEN n.census_block_group IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.opportunity_tier AS old_tier, n.opportunity_tier AS new_tier,
       o.accessibility_rating AS old_rating, n.accessibility_rating AS new_rating,
       o.is_underserved AS old_underserved, n.is_underserved AS new_underserved,
       o.opportunity_score AS old_score, n.opportunity_score AS new_score
FROM {{national_mart}} o FULL JOIN {{mart_incremental_refresh}} n USING (census_block_group)
WHERE (old_tier, old_rating, old_underserved)
      IS DISTINCT FROM (new_tier, new_rating, new_underserved)
