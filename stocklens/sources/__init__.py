"""Readers for Parquet tables and for export files stored in a folder or a table."""
