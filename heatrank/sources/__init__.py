"""Readers for Parquet tables, text files and URLs, and parsers for line-based formats."""
