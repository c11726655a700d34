"""batchlens: keyed summaries, word frequencies, graph search, item similarity and
evaluation splits as composable Spark DataFrame jobs.

Operators take and return DataFrames and are built from Spark's own functions, so
Catalyst plans them and they scale out with the cluster.  ``batchlens.plans`` holds
the end-to-end jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
