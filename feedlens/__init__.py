"""feedlens: Spark-native analytics for feeds of posts, text lines, ticks and flight telemetry.

The package is organised by what a piece of code is:

* ``functions``  column expressions (text cleaning, tokenising, JSON fields, sentiment scoring)
* ``operators``  DataFrame -> DataFrame building blocks (counts, windows, state, merges)
* ``sources``    readers for the raw tables, as batch or as streams
* ``streaming``  sinks, the query runner and progress reporting
* ``plans``      the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame

Every operator accepts batch and streaming DataFrames unless its docstring says otherwise.
"""

__version__ = "0.1.0"
