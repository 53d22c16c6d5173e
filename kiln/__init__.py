"""kiln: analytics jobs for a retail data platform, written as Spark DataFrame plans.

Sub-packages:

* ``kiln.sources``   – readers and writers for files, warehouse tables and JDBC databases.
* ``kiln.functions`` – column expressions (text, dates, nested values) and user-function examples.
* ``kiln.operators`` – reusable DataFrame-to-DataFrame building blocks (joins, windows, graph
  loops, data quality, log parsing, machine learning helpers).
* ``kiln.streaming`` – Structured Streaming jobs that share their transforms with batch code.
* ``kiln.plans``     – the end-to-end reports; each takes ``(spark, data_dir)`` and returns a
  DataFrame over the raw tables stored in ``data_dir``.
"""

__all__ = ["session"]
