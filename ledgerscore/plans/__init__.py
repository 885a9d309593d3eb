"""Jobs: each takes a SparkSession and the folder holding the input tables and
returns a DataFrame, writing its output tables where the job calls for it."""
