"""tidepool: batch and streaming data-processing jobs as functions over
Spark DataFrames.

Subpackages: ``sources`` (tables, files, replayed and live streams),
``sinks`` (files, JDBC, set stores, topics, console), ``functions`` (column
expressions: splitting, strict parsing, record parsers), ``operators``
(DataFrame-in, DataFrame-out building blocks), ``plans`` (complete jobs of
``(spark, table_folder)``) and ``streaming`` (replay, exactly-once batch
outputs, carried state, keyed state processors).
"""
