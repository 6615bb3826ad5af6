"""Query jobs. Each public job takes ``(spark, root, **params)`` and returns a DataFrame."""
