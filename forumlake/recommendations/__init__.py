"""Post type, question and tag recommendations for users."""
