"""Reports on ratings, rankings and data quality. They never modify the stored state."""
