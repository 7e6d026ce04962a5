"""Named queries over a folder of Parquet tables; each takes ``(spark, sf_dir)`` and returns a DataFrame.

A ``*_SQL`` constant next to a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
