"""Data quality checks. Each returns its findings as rows and never drops data or fails a load."""
