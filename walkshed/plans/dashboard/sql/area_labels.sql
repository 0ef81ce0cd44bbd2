SELECT census_block_group, format('CBG: {} | {}', census_block_group, opportunity_tier) AS tooltip,
       format('{:,}', total_population) AS population_text, gyms_within_half_mile,
       gyms_within_1_mile, format('{:.2f} miles', distance_to_nearest_gym_miles) AS nearest_text,
       accessibility_rating, format('${:,}', median_household_income) AS income_text,
       format('{:,}', pop_age_18_54) AS working_age_text,
       format('{:,}', round_even(opportunity_score, 0)::BIGINT) AS score_text
FROM {{shown_areas}}
