"""Film data jobs built from the generic operators.

Each subpackage has the same layout: job modules that take DataFrames and paths, ``queries`` with entry points
that run the jobs on a directory of source tables, and ``sql`` with the DuckDB reference queries that the tests
compare their results against.
"""
