SELECT DISTINCT census_block_group, state, county, state_fips, county_fips, tract_code, block_group,
       geometry AS geometry_json, longitude IS NOT NULL AS has_geography
FROM area_boundaries JOIN {{area_centroids}} USING (census_block_group)
WHERE state = 'CA' AND county = 'San Francisco County'
