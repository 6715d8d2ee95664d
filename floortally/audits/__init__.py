"""Data quality checks on the feeds, and reconciliation of what the report excludes or double-counts."""
