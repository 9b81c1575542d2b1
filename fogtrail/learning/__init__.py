"""Machine learning models built on pattern probabilities."""
