"""Warehouse loads and analytics for question-and-answer communities, on Apache Spark."""

__version__ = "0.1.0"
