"""Named jobs: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding one ``<table>.parquet`` dataset per input
table. Modules group the jobs by domain; reference SQL constants beside a
job state what it returns, for checking it against another engine.
"""
