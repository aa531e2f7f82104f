"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries build their dependencies from the raw inputs and write only to scratch directories. Date, keyword and code
parameters default to example values. Where a result can be expressed in SQL, a `*_SQL` constant next to the query
provides an independent DuckDB reference implementation, and the tests compare the two.
"""
