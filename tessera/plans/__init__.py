"""Domain jobs. Each module holds DataFrame-level functions with the usual
thresholds as parameter defaults, ``<name>_job(spark, root)`` wrappers that
read the tables stored under ``root``, and DuckDB statements of the same
results used by the tests.

Modules: ``stations`` (bike-sharing occupancy), ``servers`` (load samples,
anomalies), ``robots`` (plants, robots, failures), ``stocks`` (ticks),
``flights`` (route graph), ``reviews`` (pairs, yearly counts, words), ``ml``
(classifiers), ``conversations`` (questions and answers), ``udfs`` (caller
functions), ``general`` (joins, sets, filters, text and CSV round trips);
and, over caller-supplied tables, ``people``, ``weblogs``, ``media``,
``apps``, ``retail``, ``patches``, ``places`` and ``social``.
"""
