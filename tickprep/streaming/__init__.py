"""Structured Streaming jobs over a landing folder of quote-feed Parquet files."""
