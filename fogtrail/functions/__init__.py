"""Column expressions over patterns and probabilities."""
