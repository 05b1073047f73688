"""Pollution classifier: features, splits, training, scoring and evaluation on Spark ML."""
