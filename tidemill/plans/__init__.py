"""Predefined jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame.

`data_dir` contains the input tables described in `tidemill.sources.dataset`. A plan only wires
those tables to operators and flows. Plans that write output accept a `lake_dir` and resume from
the last run there; if it is omitted, they write to a new lake in the scratch directory.
Each module has a companion `*_sql` module with equivalent DuckDB queries for the tests.
"""
