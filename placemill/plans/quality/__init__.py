"""Data quality checks, duplicate detection and proposed corrections for place records."""
