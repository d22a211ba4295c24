"""Batch jobs. Each takes a Spark session and the input table directory, and returns its result.

Jobs that write output also take an ``output_dir``, in which they overwrite their own datasets.
If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries that the tests use as a reference.
"""
