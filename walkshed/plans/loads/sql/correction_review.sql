WITH corrections AS (
    SELECT census_block_group, count(*) AS lines,
           arg_max(COLUMNS('population|income'), (loaded_at, upload_line_id))
    FROM {{manual_upload_load}} JOIN manual_uploads USING (upload_line_id)
    WHERE status = 'ok'
    GROUP BY census_block_group
), census AS (
    SELECT *, {{demand_score}}::DOUBLE AS census_demand_score FROM {{demographics_staging}}
), corrected AS (
    SELECT census_block_group, lines,
           coalesce(c.total_population, d.total_population) AS total_population,
           coalesce(c.median_household_income, d.median_household_income)
               AS median_household_income,
           coalesce(c.employed_population, d.employed_population) AS employed_population,
           census_demand_score, pop_age_18_54
    FROM corrections c LEFT JOIN census d USING (census_block_group)
)
SELECT * EXCLUDE (pop_age_18_54), {{demand_score}}::DOUBLE AS corrected_demand_score
FROM corrected
