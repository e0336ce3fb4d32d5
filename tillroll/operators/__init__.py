"""DataFrame to DataFrame steps of the load and the analyses over its tables."""
