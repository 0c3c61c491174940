"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Payload decoding keeps the last value of a repeated JSON name.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Shuffles begin with this many partitions, and Spark joins small ones. A task's share of a
# large log thus stays small, whatever the session's number of shuffle partitions. Up to 200,
# Spark writes records to their partitions as they come; beyond, a task holds and sorts its whole input first.
PARTITIONS_CONF, PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "200"

# A shuffled join holds the table's share in a hash map if no share is larger than a usual partition.
# Records then pass by unsorted, so that a hot reader's or article's need no memory.
HASH_JOIN_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A hot key's partition is split once it is larger than a usual one.
SKEWED_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


def ensure_settings(spark: SparkSession) -> None:
    """Apply the session settings that payload decoding and joins of large logs depend on."""
    for key, value in JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(PARTITIONS_CONF, None) is None:
        spark.conf.set(PARTITIONS_CONF, PARTITIONS)
    for name in (HASH_JOIN_CONF, SKEWED_CONF):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, spark.conf.get(PARTITION_SIZE_CONF))


def state_root(spark: SparkSession) -> str:
    """The shared folder for job state and outputs: ``spark.checkpoint.dir``.

    On a cluster this must name a folder every executor can reach. Only a
    local session without the setting gets a folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keylog-state-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the state root for one run's output."""
    return f"{state_root(spark)}/keylog/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
