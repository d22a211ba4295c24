"""Readers that load stored tables, raw files, archives and web pages into DataFrames."""
