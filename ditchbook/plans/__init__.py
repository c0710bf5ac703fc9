"""Batch jobs.

Each job takes a SparkSession and a directory of tables and returns a DataFrame. Jobs that write
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
