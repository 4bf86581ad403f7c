"""Predefined analyses of the app's tables.

Each takes a SparkSession and the data directory, and returns a DataFrame. Each module has a companion
module of equivalent DuckDB SQL queries, which the tests use as a reference implementation.
"""
