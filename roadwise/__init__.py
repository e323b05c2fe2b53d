"""Batch analytics, cleaning, loading and severity models for road-incident records, on Spark."""

__version__ = "0.1.0"
