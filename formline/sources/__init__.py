"""Readers and writers: XML charts, CSV files, Parquet tables and scratch space."""
