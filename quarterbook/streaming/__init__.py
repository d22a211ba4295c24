"""Structured Streaming jobs that process files as they are added to an input table.

Each job processes the available input and returns its output table. When rerun with the same ``output_dir``, even
after an interruption, it resumes from its checkpoint without losing or duplicating rows. If ``every`` is set, for
example to ``"5 minutes"``, the job keeps running with that trigger interval.

Filings can be corrected and resent over a year later, so no job uses a watermark and late data is never dropped.
"""
