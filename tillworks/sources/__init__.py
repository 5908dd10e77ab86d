"""Data sources and sinks: shop tables, JSON Lines, Parquet, topics and the archive."""
