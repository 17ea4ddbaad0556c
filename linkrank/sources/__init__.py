"""Readers and writers: Parquet tables, edge sources and the tab-separated exchange formats."""
