"""Predefined queries over a data directory.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist or
publish output also accept ``work_dir``: rerunning with the same one resumes or overwrites the previous run.
If it is omitted, they use a temporary directory that lasts for the lifetime of the Spark application.
"""
