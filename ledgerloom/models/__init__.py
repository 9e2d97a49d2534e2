"""Models trained on the tables to impute missing values and flag likely errors."""
