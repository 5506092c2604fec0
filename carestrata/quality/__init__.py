"""Data quality: issues in the raw tables and their impact on the summary."""
