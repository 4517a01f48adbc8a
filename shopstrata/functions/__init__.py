"""Column expressions for timestamps, monetary amounts, missing values and strings."""
