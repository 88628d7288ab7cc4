"""Data quality checks for the incoming feed and the stored tables."""
