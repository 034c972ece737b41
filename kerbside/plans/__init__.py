"""Fleet batch jobs, with one package per domain.

In each package, the topic modules contain DataFrame transformations, `queries` runs them on a folder of
tables, and `sql` defines equivalent DuckDB queries that the tests use as a reference.
"""
