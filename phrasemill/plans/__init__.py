"""Named queries over a folder of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output accept an optional path. It defaults to the session's scratch folder, which exists for the
lifetime of the application. The ``*_sql`` modules provide DuckDB reference queries, and the tests compare the results
of the two implementations.
"""
