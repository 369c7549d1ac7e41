"""Complete jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``: ``ticks``, ``pairs``,
``fetch_requests``, ``stored_days`` and ``symbols``.
"""
