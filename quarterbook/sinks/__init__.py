"""Writers for job outputs: tables, staging files, exports and reports."""
