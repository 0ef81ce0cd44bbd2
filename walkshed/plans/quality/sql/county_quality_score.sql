WITH faults AS (
    SELECT census_block_group[:5] AS county_code, longitude IS NULL AS boundary,
           total_population IS NULL AS population,
           (total_population > 0) IS TRUE AND median_household_income IS NULL AS income,
           (total_population > 0) IS TRUE AND employed_population IS NULL AS employment
    FROM {{area_centroids}} LEFT JOIN {{demographics_staging}} USING (census_block_group)
)
SELECT county_code, count(*) AS areas, count(*) FILTER (boundary) AS bad_boundaries,
       count(*) FILTER (population) AS missing_population,
       count(*) FILTER (income) AS missing_income,
       count(*) FILTER (employment) AS missing_employment,
       1 - count(*) FILTER (boundary OR population OR income OR employment) / count(*)
           AS quality_score
FROM faults
GROUP BY county_code
