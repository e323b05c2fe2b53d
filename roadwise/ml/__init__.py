"""Severity models: feature steps, training, cross-validation and evaluation on Spark ML."""
