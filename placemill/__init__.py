"""Audit, warehouse, search and analyse points of interest with Spark."""
