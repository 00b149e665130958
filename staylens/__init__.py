"""Spark analytics for a hotel chain's paid-visibility ("boost") programme.

Hotels pay extra commission (the *take*) in return for a promised revenue
uplift.  The library answers three questions over the programme's source
tables, as lazy DataFrame transformations that run on any Spark cluster:

1. Which hotels are eligible, and what share of them opted in, by city and hub?
2. How many hotels are enrolled each day, and how much take do they yield?
3. Did active subscribers receive the uplift they were promised?

Layout:

* ``config``     report parameters (dates, codes, thresholds)
* ``schemas``    declared schemas of the twelve source tables
* ``sources``    readers and writers: parquet, JDBC, CSV hand-over files,
                 spreadsheet exports, snapshots and partitioned publishing
* ``functions``  column expressions with semantics of their own
* ``operators``  reusable relational building blocks (change-log merge,
                 interval expansion and overlap, null-safe joins, totals)
* ``plans``      the analyses, one function per result table
* ``streaming``  Structured Streaming versions of the booking jobs
* ``jobs``       entry points taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
