"""Whole jobs over a folder of Parquet tables; each takes ``(spark, data_dir)``."""
