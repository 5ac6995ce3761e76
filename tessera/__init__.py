"""tessera: message ingest, keyed cell tables and stream analytics on Spark.

The package is a library of DataFrame-to-DataFrame operators:

* ``sources``   -- batch and streaming readers and writers (text, delimited,
  JSON, Parquet, libsvm, Avro, sequence files, catalog tables, broker topics).
* ``functions`` -- column expressions for text, access logs, request records
  and item traces.
* ``operators`` -- cell tables, relational work, sampling, statistics, graphs,
  features, models, mining, recommendation and evaluation.
* ``streaming`` -- stream runners, windowed counts, sketches, online learners.
* ``plans``     -- complete jobs over a folder of tables, one function per job,
  each taking ``(spark, tables_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
