"""DataFrame operators: each takes DataFrames and explicit column names and returns a DataFrame."""
