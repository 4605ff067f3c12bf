"""Data transformations, organized into one package per domain.

In each package, the modules define operators that transform `Tables` into DataFrames, `jobs` runs
them on a directory of tables, and the `.sql` files provide equivalent DuckDB queries for the tests.
"""
