"""Query plans: each function takes (spark, data_dir) and returns the job's DataFrame."""
