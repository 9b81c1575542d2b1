"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Intermediate output is written to a new directory under ``spark.checkpoint.dir``.
"""
