SELECT market_id, census_block_group,
       n.gyms_within_1_mile - m.gyms_within_1_mile AS hidden_within_1_mile,
       n.gyms_within_half_mile - m.gyms_within_half_mile AS hidden_within_half_mile,
       m.opportunity_tier AS market_tier, n.opportunity_tier AS national_tier,
       (m.opportunity_score - n.opportunity_score)::DOUBLE AS score_overstated_by
FROM {{rated_market_areas}} m JOIN {{rated_areas}} n USING (census_block_group)
WHERE n.gyms_within_1_mile != m.gyms_within_1_mile
