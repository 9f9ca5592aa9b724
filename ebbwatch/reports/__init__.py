"""Reports on input data, labels, features, predictions and retention actions."""
