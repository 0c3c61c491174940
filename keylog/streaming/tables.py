"""Streams of records joined to tables that change while the streams run.

The records of a table's log and the stream's own records arrive in one query.
Rows are grouped by a hash of their key, and each group keeps its keys' table
records in Spark's state store. A batch looks up the keys it holds and nothing
else, so its cost depends neither on the size of the table nor on how many batches
came before it; a restart goes on from the saved state.

A single key can hold a large part of a stream. Its records are therefore spread
over several slices, and every table record goes to all slices of its key.

The session settings ``spark.keylog.stream.buckets`` (64) and
``spark.keylog.stream.slices`` (2) say into how many groups keys are hashed and how
many slices each group has. Their product bounds the parallel tasks of these joins.
They are part of the layout of saved state: a job must keep the numbers it was first
started with.
"""

from __future__ import annotations

import json
import pickle
import sys
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import IntegralType

from keylog.streaming.runner import ensure_streaming_settings

# Groups of keys, and slices of each group, unless the session says otherwise.
BUCKETS_CONF, SLICES_CONF = "spark.keylog.stream.buckets", "spark.keylog.stream.slices"
BUCKETS, SLICES = "64", "2"

# The processors below travel with their code, so that workers need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows whose keys are looked at together, the most shares of a group, and rows of a share that are handled at once.
ROWS_AT_ONCE, MOST_SHARES, ROWS_TOGETHER = 500_000, 256, 10_000

# Order of a table's records with the same time, and of records of one stream.
POSITION = ["topic_partition", "log_offset"]


class KeyedState:
    """One text per key, kept in a group's map state."""

    def __init__(self, handle, name: str):
        self.values = handle.getMapState(name, "key string", "value string")

    def get(self, keys: Sequence[str]) -> dict[str, list]:
        """What is kept for ``keys``; keys without state are left out."""
        if not self.values.exists():
            return {}
        found = {key: self.values.getValue((key,)) for key in keys}
        return {key: json.loads(value[0]) for key, value in found.items() if value is not None}

    def put(self, key: str, value: list) -> None:
        self.values.updateValue((key,), (json.dumps(value, ensure_ascii=False, separators=(",", ":")),))


class Spool:
    """Parts of a group's rows, kept for later looks: in memory while they are few, else in a temporary file."""

    def __init__(self, in_memory: int = 16 << 20):
        self.file, self.parts, self.rows = tempfile.SpooledTemporaryFile(in_memory), 0, 0

    def __enter__(self) -> Spool:
        return self

    def __exit__(self, *error) -> None:
        self.file.close()

    def add(self, part: pd.DataFrame) -> None:
        if len(part):
            pickle.dump(part, self.file, pickle.HIGHEST_PROTOCOL)
            self.parts += 1
            self.rows += len(part)

    def __iter__(self) -> Iterator[pd.DataFrame]:
        """The rows in their order; small parts come together."""
        self.file.seek(0)
        waiting: list[pd.DataFrame] = []
        for left in reversed(range(self.parts)):
            waiting.append(pickle.load(self.file))
            if left == 0 or sum(map(len, waiting)) >= ROWS_TOGETHER:
                yield pd.concat(waiting, ignore_index=True) if len(waiting) > 1 else waiting[0]
                waiting = []


def shares(rows: Iterator[pd.DataFrame], key: str, most: int = ROWS_AT_ONCE) -> Iterator[Spool]:
    """A group's rows, dealt by key into shares of about ``most`` rows.

    All rows of a key are in one share. What is known of the keys of one share fits
    memory, however many keys the group has.
    """
    with Spool() as whole:
        for part in rows:
            whole.add(part)
        n = min(-(-whole.rows // most), MOST_SHARES)
        if n <= 1:
            yield whole
            return
        with ExitStack() as files:
            dealt = [files.enter_context(Spool((16 << 20) // n)) for _ in range(n)]
            for part in whole:
                for i, own in part.groupby(pd.util.hash_array(part[key].to_numpy(object)) % n):
                    dealt[i].add(own)
            yield from dealt


class AsOfProcessor(StatefulProcessor):
    """Attaches to each stream record the version of its key that was current at its time.

    All versions of a key are kept, since records may arrive after a later version.
    """

    def __init__(self, version_cols: list[str], row_cols: list[str], keep_misses: bool, counted: bool):
        self.version_cols, self.row_cols = version_cols, row_cols
        self.keep_misses, self.counted = keep_misses, counted

    def init(self, handle) -> None:
        self.state = KeyedState(handle, "versions")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for share in shares(rows, "table_key"):
            yield from self.share_joined(share)

    def share_joined(self, share: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fields = ["table_key", "at_micros", *POSITION, "live", *self.version_cols]
        history: dict[str, list] = {}
        changed = set()
        # A record's version may come behind it, so records wait until all versions are known.
        for chunk in share:
            history |= self.state.get([k for k in chunk["table_key"].unique() if k not in history])
            new = chunk.loc[chunk["is_version"], fields]
            for record in new.astype(object).where(new.notna(), None).itertuples(index=False, name=None):
                history.setdefault(record[0], []).append([int(v) for v in record[1:4]] + [bool(record[4]), *record[5:]])
            changed.update(new["table_key"])
        for k in changed:
            self.state.put(k, history[k])
        for chunk in share:
            reads = chunk.loc[~chunk["is_version"], ["table_key", "at_micros", *self.row_cols]]
            if len(reads):
                yield self.joined(reads, history, fields)

    def joined(self, reads: pd.DataFrame, history: dict[str, list], fields: list[str]) -> pd.DataFrame:
        kept = [(k, *v) for k in reads["table_key"].unique() for v in history.get(k, [])]
        versions = pd.DataFrame(kept, columns=fields).astype({"at_micros": "int64", "table_key": object})
        versions = versions.sort_values(["at_micros", *POSITION]).drop(columns=POSITION)
        # Of versions with one time, the last in log order is the one that counts.
        joined = pd.merge_asof(reads.astype({"table_key": object}).sort_values("at_micros"), versions, on="at_micros", by="table_key")
        live = joined["live"].eq(True)
        joined.loc[~live, self.version_cols] = None
        out = (joined if self.keep_misses else joined[live])[[*self.row_cols, *self.version_cols]]
        if self.counted:
            out = out.groupby(list(out.columns), dropna=False, sort=False).size().reset_index(name="n")
        return out.astype(object).where(out.notna(), None)


class LatestCountProcessor(StatefulProcessor):
    """Counts stream records under a field of their key's latest table record, as changes of totals.

    When that field changes, all records of the key move from the old total to the new one.
    """

    def __init__(self, field: str, missing: str):
        self.field, self.missing = field, missing

    def init(self, handle) -> None:
        self.state = KeyedState(handle, "counts")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changes: Counter[str] = Counter()
        for share in shares(rows, "table_key"):
            self.count(share, changes)
        yield pd.DataFrame([(group, n) for group, n in changes.items() if n], columns=["group_key", "n"])

    def count(self, share: Iterable[pd.DataFrame], changes: Counter[str]) -> None:
        newest: dict[str, list] = {}
        reads: Counter[str] = Counter()
        for chunk in share:
            versions = chunk.loc[chunk["is_version"], ["table_key", "log_offset", "live", self.field]]
            for k, at, live, value in versions.itertuples(index=False, name=None):
                if k not in newest or at > newest[k][0]:
                    newest[k] = [int(at), value if live and isinstance(value, str) else self.missing]
            reads.update(chunk.loc[~chunk["is_version"], "table_key"])
        kept = self.state.get([*{**newest, **reads}])
        for k in {**newest, **reads}:
            at, group, n = kept.get(k, [-1, self.missing, 0])
            changes[group] -= n
            at, group = max([at, group], newest.get(k, [-1, self.missing]), key=lambda version: version[0])
            n += reads[k]
            changes[group] += n
            self.state.put(k, [at, group, n])


class FirstItemsProcessor(StatefulProcessor):
    """Tells for each record whether its item is among the first few different ones of its key and period."""

    def __init__(self, most: int):
        self.most = most

    def init(self, handle) -> None:
        self.state = KeyedState(handle, "first")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for share in shares(rows, "place"):
            yield from self.decided(share)

    def decided(self, share: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[str, list] = {}
        # Per place, the new items that come first so far and where each of them comes first.
        opened: dict[str, dict] = {}
        for chunk in share:
            unseen = [place for place in chunk["place"].unique() if place not in kept]
            kept |= dict.fromkeys(unseen, ()) | self.state.get(unseen)
            for place, item, *at in chunk[["place", "item", "at_micros", *POSITION]].itertuples(index=False, name=None):
                room = self.most - len(kept[place])
                if room > 0 and item not in kept[place]:
                    self.open(opened.setdefault(place, {}), item, tuple(at), room)
        for place, items in opened.items():
            self.state.put(place, [*kept[place], *sorted(items, key=items.get)])
        for chunk in share:
            first, used = [], []
            for place, item, *at in chunk[["place", "item", "at_micros", *POSITION]].itertuples(index=False, name=None):
                new = opened.get(place, {})
                first.append(item in new or item in kept[place])
                used.append(len(kept[place]) + sum(begin <= tuple(at) for begin in new.values()))
            yield chunk[[*POSITION, "owner", "item"]].assign(is_first=first, used=used)

    @staticmethod
    def open(items: dict, item: str, at: tuple, room: int) -> None:
        """Note that ``item`` comes at ``at``, and keep the ``room`` items that come first.

        An item that is left out comes back if it turns out to come earlier than one of those.
        """
        if item not in items or at < items[item]:
            items[item] = at
            if len(items) > room:
                del items[max(items, key=items.get)]


def first_items(stream: DataFrame, key: str, item: str, period: Column, most: int) -> DataFrame:
    """Each record with ``is_first``, whether its item is among the first ``most`` different ones of its key in
    its ``period``, and ``used``, how many there are so far.

    Records are taken in the order of their times within a batch, and batches as they come. State
    is at most ``most`` items for each key and period. All records of a key go through one
    task of a batch, since each decision depends on the ones before; that task keeps only their columns here.
    """
    ensure_streaming_settings(stream.sparkSession)
    buckets = int(stream.sparkSession.conf.get(BUCKETS_CONF, BUCKETS)) * int(stream.sparkSession.conf.get(SLICES_CONF, SLICES))
    rows = stream.select(
        F.pmod(F.xxhash64(key), F.lit(buckets)).alias("key_group"), F.concat_ws("|", period, key).alias("place"), F.col(key).alias("owner"),
        F.col(item).alias("item"), F.unix_micros("record_ts").alias("at_micros"), *POSITION,
    )
    found = rows.groupBy("key_group").transformWithStateInPandas(
        FirstItemsProcessor(most), "topic_partition int, log_offset long, owner string, item string, is_first boolean, used int", "append", "none"
    )
    return found.withColumnsRenamed({"owner": key, "item": item})


def _grouped(
    stream: DataFrame, versions: DataFrame, stream_key: str, version_key: str, version_cols: Sequence[str], row_cols: Sequence[str]
) -> GroupedData:
    """Both inputs in one stream, grouped by key; stream records of a key are dealt over its slices.

    Rows reach Python as named tuples, so no column name may begin with an underscore.
    """
    ensure_streaming_settings(stream.sparkSession)
    conf = stream.sparkSession.conf
    buckets, slices = int(conf.get(BUCKETS_CONF, BUCKETS)), int(conf.get(SLICES_CONF, SLICES))
    bucket = F.pmod(F.xxhash64("table_key"), F.lit(buckets)) * slices
    table = versions.select(
        F.col(version_key).alias("table_key"), F.unix_micros("record_ts").alias("at_micros"), *POSITION, F.col("_live").alias("live"), *version_cols,
        F.lit(True).alias("is_version"),
    ).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    # Numbers are never null, so that pandas keeps them as integers.
    numbers = {f.name for f in stream.schema if isinstance(f.dataType, IntegralType)}
    table = table.withColumns({f"row_{c}": F.lit(0).cast(stream.schema[c].dataType) for c in row_cols if c in numbers})
    rows = stream.select(
        F.col(stream_key).alias("table_key"), F.unix_micros("record_ts").alias("at_micros"), *POSITION, F.lit(False).alias("live"),
        *[F.col(c).alias(f"row_{c}") for c in row_cols],
        F.lit(False).alias("is_version"), F.pmod(F.xxhash64(*POSITION), F.lit(slices)).cast("int").alias("slice"),
    )
    both = table.unionByName(rows, allowMissingColumns=True).filter(F.col("table_key").isNotNull())
    return both.withColumn("key_group", bucket + F.col("slice")).drop("slice").groupBy("key_group")


def stream_as_of_join(
    stream: DataFrame,
    versions: DataFrame,
    stream_key: str,
    version_key: str,
    version_cols: Sequence[str],
    how: str = "inner",
    keep: Sequence[str] | None = None,
    counted: bool = False,
) -> DataFrame:
    """Join each record of a stream to the table version of its key current at the record's time.

    ``versions`` is the table's log as a stream, as made by ``keylog.plans.common.versions_of``.
    ``how='left'`` keeps records without a live version. ``keep`` names the stream's columns to
    return; with ``counted`` equal result rows of a group become one row with their number ``n``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keep = list(stream.columns if keep is None else keep)
    types = {f.name: f.dataType.simpleString() for f in [*stream.schema, *versions.schema]}
    columns = [f"row_{c} {types[c]}" for c in keep] + [f"{c} {types[c]}" for c in version_cols] + (["n long"] if counted else [])
    joined = _grouped(stream, versions, stream_key, version_key, version_cols, keep).transformWithStateInPandas(
        AsOfProcessor(list(version_cols), [f"row_{c}" for c in keep], how == "left", counted), ", ".join(columns), "append", "none"
    )
    return joined.select(*[F.col(f"row_{c}").alias(c) for c in keep], *version_cols, *(["n"] if counted else []))


def stream_latest_counts(
    stream: DataFrame, versions: DataFrame, stream_key: str, version_key: str, field: str, missing: str = "unknown"
) -> DataFrame:
    """Changes ``(group_key, n)`` of the number of records per ``field`` of their key's latest table record.

    Records whose key has no live table record, or one without the field, count under ``missing``.
    """
    return _grouped(stream, versions, stream_key, version_key, [field], []).transformWithStateInPandas(
        LatestCountProcessor(field, missing), "group_key string, n long", "append", "none"
    )
