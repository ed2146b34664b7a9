"""Predefined queries over a dataset: a directory with one ``NAME.parquet`` per table.

Every query is a function of ``(spark, sf_dir)`` that runs library code with the standard parameters.
Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB
equivalent, and the tests compare the two results.
"""
