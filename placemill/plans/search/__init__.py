"""Batch place search by attribute, coordinate, radius and polygon."""
