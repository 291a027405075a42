"""tessera: analytics jobs on Spark DataFrames.

The package turns questions about bike-sharing stations, server load, robot
failures, stock ticks, flight routes and product reviews into Spark plans:

* ``tessera.sources``   - declared schemas, table and file readers, writers.
* ``tessera.functions`` - column expressions shared by the jobs (calendar
  fields from text dates, word splitting, number formatting).
* ``tessera.operators`` - reusable DataFrame operators (conditional ratios,
  period comparisons, best-per-group, rows at the maximum, pair counts,
  graph searches, set operations).
* ``tessera.plans``     - the domain jobs, each a function of DataFrames plus
  a ``*_job(spark, root)`` wrapper that loads the tables from ``root``.
* ``tessera.streaming`` - Structured Streaming versions of the monitoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
