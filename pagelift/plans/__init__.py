"""Batch jobs.

Each job takes a SparkSession and the directory of the input tables, and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under the session's checkpoint directory.
"""
