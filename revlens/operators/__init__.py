"""Business operators: DataFrame in, DataFrame out, built from Spark's built-in expressions."""
