"""Named jobs: each takes ``(spark, root)`` and returns a DataFrame over the tables in ``root``.

Module constants ending in ``_SQL`` state what a job returns as plain SQL
(DuckDB dialect) over views named after the tables; the test suite compares
the jobs with them.
"""
