"""Customer features and machine learning models trained on the sales data."""
