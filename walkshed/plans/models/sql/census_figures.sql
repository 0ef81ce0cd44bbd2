-- The surrounding statement's census_rows with the four figures that describe an area.
SELECT *, b01001e1 AS total_population,
       list_sum([0, b01001e7, b01001e8, b01001e9, b01001e10, b01001e11, b01001e12, b01001e13,
                 b01001e31, b01001e32, b01001e33, b01001e34, b01001e35, b01001e36, b01001e37])
           ::BIGINT AS pop_age_18_54,
       b19013e1 AS median_household_income, b23025e3 AS employed_population
FROM census_rows
