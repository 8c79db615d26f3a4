"""Parsing, measuring, comparing, simplifying and repairing place footprints."""
