"""Quarterbook: Spark jobs that turn quarterly accounting filings into expense reports."""

__version__ = "0.1.0"
