"""Runnable plans. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Plans are independent: each one reads from the raw tables and writes any output to a unique path in the
shared directory. A plan module's companion ``*_sql`` module contains equivalent DuckDB queries, used to
verify the results independently.
"""
