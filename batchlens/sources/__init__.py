"""Inputs and outputs: Parquet tables by name (``tables``), delimited text readers
with declared schemas and quarantine (``text``), and text writers (``writers``)."""
