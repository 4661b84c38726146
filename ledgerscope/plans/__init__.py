"""Jobs over a data folder: each function takes (spark, base_dir) and returns a DataFrame."""
