"""Reports on the data lake and star schema. Each takes DataFrames and returns a DataFrame."""
