"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables (see `tickloom.sources.inputs`). Queries that run a job create
a new store in the session's scratch directory; call the job directly to maintain a persistent store.

Each module has a matching `_sql` module with unoptimized reference implementations in plain DuckDB
SQL. The tests compare their results.
"""
