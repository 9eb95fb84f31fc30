"""Feed ingestion, publishing and data quality checks."""
