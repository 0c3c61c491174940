"""End-to-end jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding one Parquet table per log (``article_log``,
``user_log``, ``read_log``, ``keyed_lines``, ``firehose_lines``). Jobs that
write outputs put them in a fresh folder under ``spark.checkpoint.dir`` and
return what they read back.
"""
