"""Entry points that run each job with default settings on a directory of Parquet tables, given ``(spark, sf_dir)``.

Each query runs its job end to end. Any output is written to a new directory under ``spark.checkpoint.dir``,
and the query returns the result as a DataFrame. To run a job on other files, use its command in ``linetally.cli``.

Where a result can be expressed in SQL, a constant named after the query with the suffix ``_SQL`` holds the DuckDB
reference query, and the tests compare the two results.
"""
