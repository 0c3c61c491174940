"""Starting streaming queries and running them until the input is drained."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Streaming state lives in RocksDB (the provider must stay the same for every
# run of a checkpoint); commits write a changelog instead of full snapshots.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ensure_streaming_settings(spark: SparkSession) -> None:
    """Use the RocksDB state store, with changelog commits, for streaming queries."""
    for key, value in STATE_STORE.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool = True,
    commit_interval: str | None = None,
) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``available_now`` drains the input and stops. Otherwise the query keeps
    running; ``commit_interval`` (such as ``"5 seconds"``) sets how often a
    micro-batch runs, so each changed key is emitted at most once per interval
    with its latest value.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif commit_interval:
        writer = writer.trigger(processingTime=commit_interval)
    return writer.start()


# Session setting: with an interval such as "5 seconds", stream jobs keep running and start
# a batch that often; without it they stop once everything available is processed.
INTERVAL_CONF = "spark.keylog.stream.interval"


def start_job(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that drains its input, or keeps running when the session sets an interval."""
    interval = SparkSession.active().conf.get(INTERVAL_CONF, None)
    return start(writer, checkpoint, available_now=interval is None, commit_interval=interval)


def wait_for(*queries: StreamingQuery) -> None:
    """Wait until all queries of an application end; if one fails, stop the others and raise its error."""
    try:
        while not all([q.awaitTermination(1) for q in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def wait_for_first_batch(query: StreamingQuery) -> None:
    """Wait until a query that keeps running has finished a batch, or until one that drains its input ends."""
    drains = SparkSession.active().conf.get(INTERVAL_CONF, None) is None
    while not query.awaitTermination(0.2) and (drains or query.lastProgress is None):
        pass


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run one query until it ends; errors are raised here."""
    wait_for(start_job(writer, checkpoint))
