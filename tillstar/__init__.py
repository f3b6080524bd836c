"""Turn flat retail sales exports into a star-schema warehouse on Spark, and report on it."""
