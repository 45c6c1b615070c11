"""Ready-to-run queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

The ``*_SQL`` constant next to each query is its DuckDB SQL equivalent. It is an independent
reference implementation, run only by the tests to compare results.
"""
