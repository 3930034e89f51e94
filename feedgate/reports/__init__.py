"""Feed analysis reports. Each report takes DataFrames and returns a DataFrame."""
