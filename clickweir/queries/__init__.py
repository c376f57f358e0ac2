"""Entry points that take ``(spark, data_dir)``, run a job with its default settings and return the result.

``data_dir`` contains one ``<log name>.parquet`` per log. Most queries have an equivalent DuckDB statement
that serves as a simple reference implementation; the tests compare the two.
"""
