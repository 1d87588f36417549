"""Predefined queries over a folder of source tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that also publish tables take
a `run` or `folder` as the output location; by default they write under `spark.checkpoint.dir`.
"""
