"""Models trained on lots using Spark MLlib and aggregations."""
