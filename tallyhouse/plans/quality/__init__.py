"""Data quality checks for staging tables and incoming batches."""
