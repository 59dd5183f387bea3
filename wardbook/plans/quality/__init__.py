"""Data quality checks for deliveries, key constraints and table-to-document consistency."""
