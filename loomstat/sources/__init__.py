"""Readers: stored Parquet tables, CSV exports (files or a table of lines),
text-format scrape bodies, and image bytes from files or fetched urls."""
