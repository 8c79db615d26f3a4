"""Importing, auditing, profiling and cleaning the staging table."""
