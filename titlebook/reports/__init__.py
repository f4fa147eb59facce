"""Read-only reports on titles, history and input data quality."""
