"""Sinks for ordered JSONL and CSV exports and atomically published Parquet tables."""
