"""Readers for the operational data: Parquet exports, a SQL database and CSV till files."""
