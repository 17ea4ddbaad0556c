"""End-to-end jobs.  Each takes (spark, base) where ``base`` is a dataset folder
holding one Parquet table per name, plus job parameters, and returns a DataFrame."""
