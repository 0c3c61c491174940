"""Streaming jobs: copies, routed and fanned-out outputs, count and table changelogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keylog.functions.payloads import decodes
from keylog.streaming.runner import ensure_streaming_settings, run_to_end, start, start_job, wait_for_first_batch
from keylog.streaming.sinks import batch_path, batch_writer


def file_writer(stream: DataFrame, output: str, partition_by: Sequence[str] = ()) -> DataStreamWriter:
    """A query that appends every record once to Parquet files (exactly once through the sink's log)."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", output)
    return writer.partitionBy(*partition_by) if partition_by else writer


def append_to_files(stream: DataFrame, output: str, checkpoint: str, partition_by: Sequence[str] = ()) -> None:
    """Append every record once to Parquet files."""
    run_to_end(file_writer(stream, output, partition_by), checkpoint)


def start_totals(
    counts: DataFrame, key: str, count_name: str, run: str, echo_label: str | None = None
) -> list[StreamingQuery]:
    """Keep totals of the counts ``(key, n)`` that a stateful stream gives.

    Spark keeps totals in a query of their own: the first query appends the counts to
    files under ``run/counts``, the second one sums them in its state and writes the
    new total of every changed key to ``run/updates``. Both run on if jobs are kept running.
    """
    first = start_job(file_writer(counts, f"{run}/counts"), f"{run}/counts-checkpoint")
    wait_for_first_batch(first)
    written = counts.sparkSession.readStream.schema(counts.schema).parquet(f"{run}/counts")
    totals = count_writer(written, key, count_name, f"{run}/updates", echo_label, number="n")
    return [first, start_job(totals, f"{run}/checkpoint")]


def count_writer(
    counted: DataFrame, key: str, count_name: str, output: str, echo_label: str | None = None, number: str | None = None
) -> DataStreamWriter:
    """The running count of ``count_updates`` as a query that has not been started.

    Rows that stand for several records name their number in the column ``number``.
    """
    ensure_streaming_settings(counted.sparkSession)
    total = F.count(F.lit(1)) if number is None else F.sum(number)
    totals = counted.filter(F.col(key).isNotNull()).groupBy(key).agg(total.alias(count_name))
    write = batch_writer(output)
    if echo_label is None:
        return totals.writeStream.outputMode("update").foreachBatch(write)

    from keylog.sinks.console import console_line, print_lines

    def write_and_print(df: DataFrame, batch_id: int) -> None:
        write(df, batch_id)
        written = df.sparkSession.read.parquet(batch_path(output, batch_id))
        print_lines(written.select(console_line(echo_label, F.col(key), F.col(count_name)).alias("line")))

    return totals.writeStream.outputMode("update").foreachBatch(write_and_print)


def count_updates(
    counted: DataFrame, key: str, count_name: str, output: str, checkpoint: str, echo_label: str | None = None
) -> None:
    """Running count per key; each micro-batch writes the changed totals (update mode).

    Totals live in the query's state store and never expire, so late records
    are always counted. With ``echo_label`` each batch's changed totals are also
    printed as ``[label]: key, total`` lines. Runs until the available input is
    processed.
    """
    run_to_end(count_writer(counted, key, count_name, output, echo_label), checkpoint)


def start_count_updates(
    counted: DataFrame, key: str, count_name: str, output: str, checkpoint: str, commit_interval: str = "5 seconds"
) -> StreamingQuery:
    """The same count as a running query that emits changed totals once per commit interval."""
    return start(
        count_writer(counted, key, count_name, output), checkpoint, available_now=False, commit_interval=commit_interval
    )


def latest_updates(log: DataFrame, output: str, checkpoint: str) -> None:
    """Latest record per key as a changelog of upserts and deletes.

    Each micro-batch writes, for every key it touched, the key's latest record
    and ``op``: ``upsert`` when the value decodes, else ``delete``.
    """
    ensure_streaming_settings(log.sparkSession)
    latest = (
        log.filter(F.col("record_key").isNotNull())
        .groupBy("record_key")
        .agg(F.max_by(F.struct("record_value", "topic_partition", "log_offset"), F.col("log_offset")).alias("_l"))
        .select("record_key", "_l.*")
    )

    def write(df: DataFrame, batch_id: int) -> None:
        op = F.when(decodes(F.col("record_value")), F.lit("upsert")).otherwise(F.lit("delete"))
        df.withColumn("op", op).write.mode("overwrite").parquet(batch_path(output, batch_id))

    run_to_end(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def fan_out(
    derived: DataFrame,
    text_output: str,
    console_output: str,
    checkpoint: str,
    label: str,
    key: str,
    value: str,
) -> None:
    """Deliver each micro-batch of ``derived`` to a text output and the console.

    The batch is computed once and cached; each sink writes it by batch id, so
    a retried batch is neither lost nor repeated. Console lines are printed by
    the tasks and also kept in ``console_output``.
    """
    from keylog.sinks.console import console_line, print_lines

    def deliver(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            df.write.mode("overwrite").parquet(batch_path(text_output, batch_id))
            lines = df.withColumn("line", console_line(label, F.col(key), F.col(value)))
            print_lines(lines)
            lines.write.mode("overwrite").parquet(batch_path(console_output, batch_id))
        finally:
            df.unpersist()

    run_to_end(derived.writeStream.foreachBatch(deliver), checkpoint)
