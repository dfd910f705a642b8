"""Retention, engagement and user behaviour models. All are trained and scored on Spark."""
