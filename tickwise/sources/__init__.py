"""Readers and writers: source tables, CSV folders, Parquet and CSV sinks."""
