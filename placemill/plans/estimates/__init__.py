"""Low-cost approximate aggregations with bounded error, based on mergeable sketches."""
