-- An area's exact demand: the weights of its cohort, its income in thousands and its employed.
0.4 * pop_age_18_54
    + 0.3 * 0.001 * coalesce(median_household_income, 0)
    + 0.3 * coalesce(employed_population, 0)
