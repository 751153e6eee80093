"""Predefined queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Where a query can be
expressed in plain SQL, the corresponding ``_sql`` module provides a DuckDB equivalent.
"""
