"""Map datasets: GeoJSON layers, tile counts, a spatial store and postal area outlines."""
