SELECT unnest(['opportunity_score', 'gyms_within_half_mile', 'distance_to_nearest_gym_miles',
               'median_household_income']) AS metric,
       unnest([quantile_cont(opportunity_score::DOUBLE, 0.05), min(0), min(0),
               min(median_household_income)]) AS vmin,
       unnest([quantile_cont(opportunity_score::DOUBLE, 0.95), max(gyms_within_half_mile),
               max(distance_to_nearest_gym_miles), max(median_household_income)]) AS vmax
FROM {{shown_areas}}
