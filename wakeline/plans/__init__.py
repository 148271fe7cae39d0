"""Predefined jobs. Most take a SparkSession and the folder containing the input tables, and return a DataFrame.

Each ``*_sql`` module holds the DuckDB reference queries that the tests compare the matching module's results against.
"""
