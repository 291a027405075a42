"""Reusable DataFrame operators: ``aggregates`` (conditional ratios, period
counts, group quantifiers), ``ranking`` (maxima, best per group, top-k),
``pairs`` (co-occurrence counts with hot-group splitting), ``sets``
(duplicate-aware set operations), ``joins`` (left-default, semi, anti, list
explosion) and ``graph`` (breadth-first search, connected components, walk
counts)."""
