"""Column expressions for delimited lines, count keys, seasons and names."""
