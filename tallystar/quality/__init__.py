"""Data quality checks. Each returns its results as a DataFrame and, with ``strict=True``, raises on any violation."""
