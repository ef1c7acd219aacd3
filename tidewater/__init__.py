"""tidewater: everyday data work as composable Spark DataFrame jobs.

Subpackages:

- ``sources``: reading line files, delimited files and stored tables; writing
  key-value text output.
- ``functions``: column expressions shared by the jobs (field splitting,
  trimming, tokenising, timestamp and number parsing) and the small HTML
  tree builder used by record extraction.
- ``operators``: DataFrame-in, DataFrame-out building blocks (cleaning,
  profiling, reshaping, statistics, models, column-family cells, extraction).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``, plus
  the command-line entry point for the text jobs.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
