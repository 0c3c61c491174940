"""keylog: keyed event logs and the tables derived from them, as Spark jobs.

A keyed log is an append-only table of records ``(record_key, record_value,
topic_partition, log_offset, record_ts)``, as dumped from a partitioned topic.
The library reads such logs in batch or as streams, decodes JSON payloads,
filters, reshapes and routes records, reduces changelogs to the latest value
per key, enriches a record stream from those tables (against a final snapshot
or as of each record's time), and keeps running counts.

Layout:

* ``sources``   -- reading logs and text files (batch and streaming)
* ``functions`` -- column expressions: JSON decoding and field text
* ``operators`` -- DataFrame -> DataFrame building blocks (tables, joins,
  counts, sketches, merges, validation)
* ``sinks``     -- writing outputs and reading them back, console lines
* ``streaming`` -- Structured Streaming jobs with restartable state
* ``plans``     -- the end-to-end jobs, each a function of ``(spark, data_dir)``
"""
