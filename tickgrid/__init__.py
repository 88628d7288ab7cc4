"""Spark jobs that transform raw fuel price ticks into resampled price tables, maps and analytics."""

__version__ = "0.1.0"
