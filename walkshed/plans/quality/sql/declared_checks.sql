-- The 38 checks. The first required column of a model is its id.
WITH required (model, names) AS (
    VALUES ('boundaries', ['census_block_group', 'geography']),
           ('demographics', ['census_block_group', 'total_population']),
           ('places', ['place_id', 'geography', 'latitude', 'longitude']),
           ('gyms', ['place_id', 'display_name', 'gym_type', 'geography']),
           ('demand', ['census_block_group', 'demand_score', 'is_high_demand_area', 'geography']),
           ('mart', ['census_block_group', 'geography', 'geometry_json', 'total_population',
                     'demand_score', 'gyms_within_1_mile', 'gyms_within_half_mile',
                     'accessibility_rating', 'is_underserved', 'opportunity_score',
                     'opportunity_tier'])
), listed (model, column_name, accepted) AS (
    VALUES ('gyms', 'gym_type',
            ['Traditional Gym', 'Boutique Fitness', 'Sports Facility', 'Other Fitness']),
           ('demand', 'is_high_demand_area', ['true', 'false']),
           ('mart', 'accessibility_rating', ['Excellent', 'Good', 'Fair', 'Poor', 'Very Poor']),
           ('mart', 'is_underserved', ['true', 'false']),
           ('mart', 'opportunity_tier',
            ['High Opportunity', 'Medium Opportunity', 'Saturated', 'Low Priority'])
)
SELECT model, column_name, 'accepted_values' AS check_name, accepted FROM listed
UNION ALL SELECT model, unnest(names), 'not_null', NULL FROM required
UNION ALL SELECT model, names[1], 'unique', NULL FROM required
