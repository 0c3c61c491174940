"""Mixing sources to target weights by capped water-filling.

Every source is to supply a share of the mix in proportion to its weight, but
no document may repeat more than ``max_epochs`` times. Sources whose share
exceeds that are clamped to it, and what they leave over is shared out among
the others by weight, until no share exceeds its clamp.

A source's share then becomes repetitions: every document the same number of
whole times, plus one more time for documents in a seeded random order until
the share is used up. The last of these is taken in part.

A null text has size 0 and is never repeated. A null source is a source like
any other and sorts last. Rows that repeat a document id draw the same place in
the order. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.llm.common import cut, documents, packed, small_side

WORD = r"[^\x20\x09-\x0D]+"
# A source's random order is cut into 2**12 stretches; only the one where its share ends is ranked.
STRETCH_BITS = 12

ALL = (Window.unboundedPreceding, Window.unboundedFollowing)


def draw(seed: int, id_col: str = "doc_id") -> Column:
    """A document's place in the seeded random order."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def stretch(place: str) -> Column:
    return F.shiftrightunsigned(F.col(place), 64 - STRETCH_BITS)


def water_fill(sources: DataFrame, max_epochs: float, total: Column | None = None) -> DataFrame:
    """Add ``target`` to ``(source_size, weight, ...)`` rows, one per source.

    Taken in the order in which sources reach their clamp, each source's water
    level is what is left of the total per weight left; it rises while sources
    are clamped and falls after, so its highest value is the final level.
    ``total`` defaults to the sum of all sizes. Weights must be positive.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    filled = Window.orderBy(cap / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(*ALL)
    water = F.sum("source_size").over(everything) if total is None else total
    left = water - F.coalesce(F.sum(cap).over(filled), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (
        sources.withColumn("_level", left / weight_left)
        .withColumn("target", F.least(cap, F.col("weight") * F.max("_level").over(everything)))
        .drop("_level")
    )


def cycling_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give sources the weights in turn, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.lit(list(weights)), place % len(weights)))


def plan_mix(sized: DataFrame, weigh, max_epochs: float = 3.0) -> DataFrame:
    """Each source's target, whole repetitions, and where in the random order its extra one ends.

    ``sized`` has ``source``, ``size`` and ``place`` per document, and ``weigh``
    adds ``weight`` to the table of sources. One row per source; documents
    before ``end_place`` get one more repetition, the one there ``end_part`` words.
    """
    pieces = cut(sized.groupBy("source", stretch("place").alias("stretch")).agg(F.sum("size").alias("_words")))
    sources = pieces.groupBy("source").agg(F.sum("_words").alias("source_size"))
    shares = (
        water_fill(weigh(sources), max_epochs)
        .filter("source_size > 0")
        .withColumn("extra", F.expr("cast(round(target) as long) % source_size"))
        .withColumn("whole", F.expr("cast(round(target) as long) div source_size"))
    )
    same = F.col("p.source").eqNullSafe(F.col("s.source"))
    upto = Window.partitionBy("p.source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        pieces.alias("p")
        .join(shares.alias("s"), same)
        .withColumn("_left", F.col("extra") - F.sum("_words").over(upto) + F.col("_words"))
        .filter((F.col("_left") >= 0) & (F.col("_left") < F.col("_words")))
        .select("s.source", "source_size", "target", "whole", "stretch", "_left")
    )
    ends = cut(ends)
    same = F.col("d.source").eqNullSafe(F.col("e.source")) & (stretch("place") == F.col("stretch"))
    ranked = Window.partitionBy("d.source").orderBy("place", "size")
    last = (
        sized.alias("d")
        .join(ends.alias("e"), same)
        .withColumn("_part", F.col("_left") - F.sum("size").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) + F.col("size"))
        .filter((F.col("_part") >= 0) & (F.col("_part") < F.col("size")))
        .select("e.*", F.col("place").alias("end_place"), F.col("_part").alias("end_part"))
    )
    return cut(last.drop("stretch", "_left"))


def repetitions(place: Column, size: Column | None = None) -> Column:
    """Times a document is taken, by its source's plan.

    With ``size`` the words taken; without, whole copies, where the one
    document that is taken in part counts if that is half of it or more.
    """
    order = F.struct(F.shiftrightunsigned(place, 64 - STRETCH_BITS), place)
    end = F.struct(F.shiftrightunsigned("end_place", 64 - STRETCH_BITS), F.col("end_place"))
    unit = F.lit(1) if size is None else size
    part = F.col("end_round") if size is None else F.col("end_part")
    return F.col("whole") * unit + F.when(order < end, unit).when(order == end, part).otherwise(0)


def document_mix(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    sized = cut(sized_documents(documents(spark, data_dir), seed).select("doc_id", "source", "size", "place"))
    plan = plan_mix(sized, cycling_weights)
    joined = sized.alias("d").join(plan.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")), "left")
    return joined.select(
        "doc_id",
        "size",
        F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(repetitions(F.col("place"), F.col("size")), F.lit(0)).cast("long").alias("taken"),
    )


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``size`` in words and ``place`` in the random order."""
    return docs.withColumns(
        {"size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "place": draw(seed)}
    )


def mixed_documents(docs: DataFrame, seed: int = 17, weigh=cycling_weights, max_epochs: float = 3.0) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, in whole copies."""
    sized = cut(sized_documents(docs, seed).select("source", "size", "place"))
    ends = (
        sized.select(F.col("place").alias("end_place"), F.col("size").alias("end_size"), F.col("source").alias("_s"))
    )
    plan = plan_mix(sized, weigh, max_epochs).alias("p")
    same = (F.col("p.source").eqNullSafe(F.col("_s"))) & (F.col("p.end_place") == ends["end_place"])
    plan = plan.join(ends, same).groupBy("p.source", "whole", "p.end_place").agg(
        F.max((F.col("end_part") * 2 >= F.col("end_size")).cast("int")).alias("end_round")
    )
    plan = small_side(cut(plan))
    rows = packed(docs, origin=F.col("source"), place=draw(seed))
    joined = rows.join(plan, F.col("origin").eqNullSafe(F.col("source")))
    copies = joined.withColumn("copies", repetitions(F.col("place")).cast("int")).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
