"""Utilities for handling data skew caused by hot keys, large groups or large files."""
