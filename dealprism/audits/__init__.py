"""Data quality checks for the raw tables, and audits of what the report drops or double-counts."""
