-- Whether all three of an area's figures exceed their floors.
(pop_age_18_54 > 500 AND median_household_income > 75000 AND employed_population > 300) IS TRUE
