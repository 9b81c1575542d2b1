"""Readers and writers for Parquet tables, text formats and versioned state."""
