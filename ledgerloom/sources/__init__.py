"""Readers that load landed tables, ZIP files, markup, CSV and JSON into DataFrames."""
