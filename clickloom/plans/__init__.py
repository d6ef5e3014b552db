"""Predefined queries. Each takes a SparkSession and a directory of Parquet input tables, and returns a DataFrame.

Queries that write output use a new directory under the session's shared scratch directory and return
the written data. To choose the output directory, call the job or service directly, or use the CLI.

Where a query can be expressed in plain SQL, an adjacent ``*_SQL`` constant defines the DuckDB
equivalent. The tests validate each query against this reference SQL.
"""
