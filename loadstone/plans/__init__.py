"""Batch jobs and reports, organized by domain.

Every subpackage has the same three layers. Its domain modules contain transforms (DataFrames in,
a DataFrame out) and jobs (which also write output). ``queries`` runs each of them end to end on a
data directory. ``sql`` contains the equivalent DuckDB queries, which the tests compare against.
"""
