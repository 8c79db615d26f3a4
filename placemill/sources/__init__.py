"""Readers and writers for input tables, CSV deliveries, GeoJSON files and incremental tables."""
