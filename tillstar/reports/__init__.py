"""Reports over the star schema. Each takes a SparkSession and the directory containing the five tables."""
