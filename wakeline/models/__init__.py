"""Models trained with Spark, saved to the warehouse and loaded from there for scoring."""
