"""Forecasts and other fitted models, all trained on the full dataset using Spark aggregations."""
