"""Readers and writers: Parquet, CSV and JSON logs, the JSON feed, stage CSVs and saved models."""
