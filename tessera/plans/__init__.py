"""End-to-end jobs over the project's tables: each takes (spark, data_dir) and returns a DataFrame."""
