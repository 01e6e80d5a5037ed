"""Operators for preparing text corpora that train language models.

Each module holds one operator: a general function on DataFrames, and a job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
