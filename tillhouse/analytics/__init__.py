"""Market basket analysis, clustering and approximate aggregations for large datasets."""
