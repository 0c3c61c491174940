"""Work of one task stays small when its input is large."""

import functools
import gc
import re
import weakref

import pandas as pd
import pytest
from pyspark.sql import functions as F
from keylog.operators.joins import lookup_join
from keylog.plans import enrich
from keylog.streaming import tables
from keylog.streaming.tables import AsOfProcessor, FirstItemsProcessor, LatestCountProcessor


class MapState:
    """Map state of one group, in a dict."""

    def __init__(self):
        self.values = {}

    def getMapState(self, *schema):
        return self

    def exists(self):
        return bool(self.values)

    def getValue(self, key):
        return self.values.get(key)

    def updateValue(self, key, value):
        self.values[key] = value


@pytest.mark.parametrize(
    "processor, column, expected",
    [
        (AsOfProcessor(["country"], ["row_n"], False, False), "country", ["Norway"] * 19),
        (LatestCountProcessor("country", "unknown"), "n", [19]),
        (FirstItemsProcessor(2), "is_first", [False] * 18 + [True] * 2),
    ],
)
def test_stream_processors_do_not_hold_a_whole_batch(processor, column, expected):
    given, held = [], []

    def parts():
        for i in range(20):
            # The record that comes first, a table's version, arrives last.
            row = {"table_key": "a", "at_micros": 100 - 5 * i, "topic_partition": 0, "log_offset": i, "live": i == 19, "country": "Norway" if i == 19 else None}
            part = pd.DataFrame([row | {"is_version": i == 19, "row_n": i, "place": "a", "owner": "a", "item": str(i)}])
            given.append(weakref.ref(part))
            yield part
            del part
            gc.collect()
            held.append(sum(r() is not None for r in given))

    processor.init(MapState())
    found = pd.concat(list(processor.handleInputRows(("0",), parts(), None)))
    assert found[column].tolist() == expected
    assert max(held) <= 2


@pytest.mark.parametrize(
    "processor",
    [
        FirstItemsProcessor(2),
        AsOfProcessor(["country"], ["row_n"], False, False),
        LatestCountProcessor("country", "unknown"),
    ],
)
def test_stream_processors_look_at_few_keys_at_once(monkeypatch, processor):
    keys = [str(i % 50) for i in range(1000)]
    rows = pd.DataFrame({"table_key": keys, "place": keys, "owner": keys, "item": [str(i % 7) for i in range(1000)], "country": "Norway"})
    rows = rows.assign(at_micros=range(1000), topic_partition=0, log_offset=range(1000), live=True, row_n=range(1000))
    rows["is_version"] = rows["log_offset"] < 50

    def result(most):
        monkeypatch.setattr(tables, "shares", functools.partial(shares, most=most))
        asked = []
        processor.init(MapState())
        get = processor.state.get
        processor.state.get = lambda wanted: asked.append(len(wanted)) or get(wanted)
        found = pd.concat(processor.handleInputRows(("0",), (rows[i : i + 100] for i in range(0, 1000, 100)), None))
        return sorted(found.itertuples(index=False, name=None)), max(asked)

    shares = tables.shares
    (whole, all_keys), (dealt, some_keys) = result(1000), result(100)
    assert whole == dealt
    assert all_keys == 50 and some_keys < 20


@pytest.mark.parametrize("join", [lookup_join])
def test_a_hot_key_is_split_where_joined_rows_are_shuffled_again(spark, capsys, join):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", size: "1k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast("string")
        stream = spark.range(0, 40_000, 1, 8).select("id", key.alias("key"))
        table = stream.groupBy(F.col("key").alias("own")).agg(F.max("id").alias("last"))
        if join is not lookup_join:
            stream = stream.withColumn("record_ts", F.timestamp_seconds("id"))
            table = table.select("*", F.timestamp_seconds(F.lit(0)).alias("record_ts"), F.lit(0).alias("topic_partition"), F.lit(0).alias("log_offset"), F.lit(True).alias("_live"))
        joined = join(stream, table, "key", "own", split_hot=True)
        assert len(joined.collect()) == 40_000
        joined.explain()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "(skew=true)" in capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        enrich.join_users_inner,
        enrich.join_users_left,
    ],
)
def test_joins_of_large_tables_do_not_sort_records(spark, sf_small, capsys, job):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(broadcast, "-1")
    try:
        joined = job(spark, sf_small)
        joined.collect()
        joined.explain()
    finally:
        spark.conf.unset(broadcast)
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [enrich.join_users_inner, enrich.join_users_left])
def test_both_sides_of_a_join_of_reads_and_users_are_shuffled(spark, sf_small, capsys, job):
    # Spark passes reads by a hash map, and splits a hot reader's, only then.
    assert len(re.findall(r"hashpartitioning\(\w+#\d+, xxhash64\(", shuffled_plan(spark, capsys, job, sf_small))) == 2


# Beyond 200 partitions, a task that reads a log holds all of its records before it writes them.
@pytest.mark.parametrize(
    "job",
    [
        enrich.join_users_left,
        enrich.site_country_pairs,
        enrich.enriched_reads,
        enrich.reads_by_site_and_country_changelog,
    ],
)
def test_tasks_that_read_a_log_write_records_as_they_come(spark, sf_small, capsys, job):
    partitions = re.findall(r"hashpartitioning\(.*, (\d+)\)", shuffled_plan(spark, capsys, job, sf_small))
    assert partitions and max(map(int, partitions)) <= 200


def shuffled_plan(spark, capsys, job, data_dir) -> str:
    """The plan of a job whose tables are too large to broadcast."""
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(broadcast, "-1")
    try:
        job(spark, data_dir).explain()
    finally:
        spark.conf.unset(broadcast)
    return capsys.readouterr().out
