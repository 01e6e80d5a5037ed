"""logscope: web access logs, text n-grams and tamper-evident key/value tables on Spark.

The package is a set of plain DataFrame functions:

* ``logscope.functions`` - column expressions (log field parsing, size and time typing,
  SHA-256 helpers) that stay inside whole-stage code generation;
* ``logscope.sources`` - readers and writers for text lines, key/total files and
  delimited exports;
* ``logscope.operators`` - traffic aggregations, top-k, n-gram counting, sketches,
  the hashed key/value store and the Merkle tree;
* ``logscope.plans`` - whole jobs over a folder of Parquet tables, taking
  ``(spark, data_dir)`` and returning a DataFrame;
* ``logscope.streaming`` - the same jobs as restartable Structured Streaming queries.
"""

__version__ = "0.1.0"
