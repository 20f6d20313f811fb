"""tixforest: how well can one attribute of a parking ticket be predicted from the others?

The package turns yearly ticket extracts into value dictionaries, encodes tickets as labelled
examples, trains and cross-validates random forests with ``pyspark.ml``, and measures them on a
later year. Every step is a Spark DataFrame job, so the same code runs on a laptop and on a
cluster; results come back as DataFrames rather than printed text.

Layout:

* ``sources``   - reading and writing extracts, CSV, LibSVM, dictionaries and model bundles
* ``functions`` - column expressions (row hashes, strict number parsing, byte-order helpers)
* ``operators`` - DataFrame -> DataFrame building blocks (dictionaries, encoding, folds, metrics,
  profiles, forests)
* ``plans``     - end-to-end jobs that take ``(spark, folder)`` and return a result table
* ``streaming`` - Structured Streaming versions of the ingest, encode and score jobs
"""

__version__ = "0.1.0"
