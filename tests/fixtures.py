"""Small keyed logs built by the tests.

The demo logs mirror a tiny news site: seven articles on three sites, five
users in four countries and twelve reads, all loaded before any read. Names,
titles and URLs are made up for the tests, with colons, apostrophes and
non-ASCII letters among them. The odd logs add the cases real logs have:
republished and deleted articles, damaged payloads, users who move or are
deleted, unknown readers and articles, null keys and values, and dirt in ids.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from keylog.sources.logs import LOG_SCHEMA

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

SITES = {"1": "cnn", "2": "bbc", "3": "foxnews", "4": "bbc", "5": "cnn", "6": "cnn", "7": "bbc"}
# Made-up titles for the tests.
TITLES = {
    "1": "Ferries: a £2 fare",
    "2": "Gardener's guide to Ålesund",
    "3": "Überraschung: snow in May",
    "4": "Old maps found",
    "5": "Chess: draw after draw",
    "6": "Tide tables",
    "7": "Kraków's night trams",
}
USERS = {
    "11": ("Inês Falcão", "Portugal"),
    "12": ("Tuva Østby", "Norway"),
    "13": ("Haruto Mori", "Japan"),
    "14": ("Rui Brandão", "Portugal"),
    "15": ("Amaya Peñaloza", "Chile"),
}
READS = {"11": ["2", "5"], "12": ["7", "1", "2"], "13": ["3"], "14": ["2", "4", "6"], "15": ["5", "5", "3"]}


def article_json(aid: str, site=None, title=None) -> str:
    return json.dumps(
        {"site": site or SITES[aid], "title": title or TITLES[aid], "url": f"https://news.example/{aid}"},
        ensure_ascii=False,
    )


def user_json(uid: str, country=None) -> str:
    name, c = USERS[uid]
    return json.dumps({"name": name, "country": country or c}, ensure_ascii=False)


class Log:
    """Rows of one log; offsets grow per partition, times grow by a second."""

    def __init__(self, partitions: int = 3):
        self.rows: list[tuple] = []
        self.next_offset = [0] * partitions
        self.partitions = partitions

    def add(self, key, value, at: int, partition: int | None = None):
        p = partition if partition is not None else (0 if key is None else sum(map(ord, key)) % self.partitions)
        self.rows.append((key, value, p, self.next_offset[p], T0 + timedelta(seconds=at)))
        self.next_offset[p] += 1
        return self


def demo_logs():
    articles, users, reads = Log(), Log(), Log()
    t = 0
    for aid in SITES:
        articles.add(aid, article_json(aid), t)
        t += 1
    for uid in USERS:
        users.add(uid, user_json(uid), t)
        t += 1
    order = [(u, a) for u, arts in READS.items() for a in arts]
    for uid, aid in order:
        reads.add(uid, aid, t)
        t += 1
    return articles, users, reads


def odd_logs():
    articles, users, reads = demo_logs()
    t = 100
    # Republished article, deleted article, damaged payloads, dirty sites.
    articles.add("2", article_json("2", title="Weather: the sequel"), t)
    articles.add("6", None, t + 1)
    articles.add("9", '{"site":"cnn","title":"Cut off', t + 2)
    articles.add("10", article_json("10", site="BBC", title="Upper case"), t + 3)
    articles.add("11", '{"site":"bbc","title":"Dup","site":"cnn"}', t + 4)
    articles.add("12", '  {"site":"bbc","title":"Lead blanks"} trailing', t + 5)
    articles.add("13", "{'site':'bbc'}", t + 6)
    articles.add("14", '{"site":null,"title":"Null site"}', t + 7)
    articles.add("15", '{"site":{"a":1},"title":["x"]}', t + 8)
    articles.add(None, article_json("4"), t + 9)
    articles.add("16", '{"site":"\\u0062bc","title":"Escaped\\nline"}', t + 10)
    # A user moves, one is deleted, one is damaged, one has no country.
    users.add("11", user_json("11", country="Sweden"), t + 20)
    users.add("14", None, t + 21)
    users.add("15", "", t + 22)
    users.add("17", json.dumps({"name": "No Country"}), t + 23)
    users.add("18", json.dumps({"name": "Null Country", "country": None}), t + 24)
    # Reads after the changes, and dirty reads.
    t = 200
    for uid, aid in [("11", "1"), ("14", "4"), ("15", "2"), ("17", "3"), ("18", "3"), ("999", "1"),
                     ("12", "77"), ("12", " 1"), ("12", "01"), (None, "1"), ("13", None), ("13", "4"),
                     ("13", "4"), ("13", "11"), ("13", "12"), ("13", "16"), ("13", "6")]:
        reads.add(uid, aid, t)
        t += 1
    # A read logged before its user signs up.
    reads.add("19", "1", 300)
    users.add("19", user_json("11", country="Denmark"), 301)
    reads.add("19", "2", 302)
    return articles, users, reads


def write_tables(spark: SparkSession, path: str, logs) -> None:
    for name, log in zip(("article_log", "user_log", "read_log"), logs):
        spark.createDataFrame(log.rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}.parquet")


def write_demo_tables(spark: SparkSession, path: str) -> None:
    write_tables(spark, path, demo_logs())


def write_odd_tables(spark: SparkSession, path: str) -> None:
    write_tables(spark, path, odd_logs())


def log_rows(log: Log) -> list[dict]:
    cols = ["record_key", "record_value", "topic_partition", "log_offset", "record_ts"]
    return [dict(zip(cols, r)) for r in log.rows]
