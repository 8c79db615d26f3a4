"""Market analysis: catchments, competitors, districts, territories, malls and brands."""
