"""Readers of the raw sources and the Parquet lake's table I/O."""
