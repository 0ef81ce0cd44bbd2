"""Models trained on the data to impute missing values and evaluate the scoring rules."""
