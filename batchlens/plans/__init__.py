"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)`` and returns a DataFrame.  Jobs that have an
exact answer carry a DuckDB query over the same tables next to them (a constant
ending in ``_SQL``) that states the result independently; the tests compare the
two.
"""
