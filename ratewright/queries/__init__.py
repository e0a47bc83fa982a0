"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Queries that can be expressed in SQL have a reference implementation in an adjacent constant, written in DuckDB's
dialect for clarity rather than scalability. The tests check each query's result against its reference SQL.
"""
