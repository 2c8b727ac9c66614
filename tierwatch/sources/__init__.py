"""Readers that parse feeds, files, web pages and raw string tables into typed DataFrames."""
