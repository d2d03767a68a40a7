"""Machine learning models trained on sales data. Predictions are evaluated on held-out data."""
