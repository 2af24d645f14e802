"""Batch jobs. Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame.

Jobs that write tables take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL queries, which serve as
readable reference implementations that the jobs are tested against.
"""
