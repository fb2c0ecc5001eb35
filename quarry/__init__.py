"""quarry: profiling and mining of large tables and text on Spark.

The package is organised by layer:

* ``quarry.functions`` - Column expressions (text normalisation, strict
  number parsing, grade points, report formatting).
* ``quarry.sources`` - readers that turn raw lines into typed DataFrames, and
  the writers (sinks) for text, routed folders and relation files.
* ``quarry.operators`` - DataFrame-to-DataFrame operators: grouped
  statistics, binning, itemsets and rules, clustering, global ordering.
* ``quarry.plans`` - the named jobs: each reads the input tables from a
  folder and returns its result DataFrame.
* ``quarry.streaming`` - Structured Streaming versions of the ingest and
  counting jobs.
"""

__version__ = "0.1.0"
