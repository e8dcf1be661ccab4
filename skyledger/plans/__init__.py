"""Named batch jobs.  Each takes a SparkSession and the folder holding the
input tables (``<name>.parquet``) and returns the result DataFrame."""
