"""Quality rules whose limits adapt to each language and source.

A document fails outright when it has too few words or repeats itself too much.
The other limits come from the corpus: mergeable quantile sketches of word
length, symbols, repeated lines and repeated phrases are built per language and
source, and merged per language and over all for groups too small to judge by
themselves. A document is dropped when a measure lies far outside its group's
middle half, so an even group loses nothing.

A null or empty text has no words and fails. Null languages and sources are
groups like any other. Repeated rows are judged alike, and an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.common import cut, documents

# Blanks between words: space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5

# Measures compared within a group, with the slack that an even group still allows.
MEASURES = {"word_length": 3.0, "symbol_share": 0.1, "dup_line_share": 0.3, "repeat_share": 0.15}


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text column.

    Each step is its own column, so that none is evaluated twice; the costly
    ones run only for texts that repeat a window at all.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(BLANKS))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    window = lambda h, i: F.xxhash64(h, *[F.get("_h", i + k) for k in range(1, WINDOW)])
    neighbour = lambda i: F.get("_sorted", i)["g"]
    repeated = F.filter(
        "_sorted", lambda x, i: x["g"].eqNullSafe(neighbour(i - 1)) | x["g"].eqNullSafe(neighbour(i + 1))
    )
    # Windows that repeat cover each word once: up to the next such window, at most WINDOW words.
    covered = F.aggregate(
        "_at",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")),
        lambda a: a["n"],
    )
    repeats = F.size("_grams") > F.size(F.array_distinct("_grams"))
    return (
        docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN)))
        .withColumn("_lines", lines)
        .withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_grams", F.slice(F.transform("_h", window), F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0))))
        .withColumn(
            "_sorted",
            F.when(repeats, F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))),
        )
        .withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["i"])))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            }
        )
        .drop("_words", "_lines", "_h", "_grams", "_sorted", "_at")
    )


def shares() -> dict[str, Column]:
    """The measures compared within groups, from a text's counts."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
    }


def adaptive_limits(measured: DataFrame, spread: float = 3.0, least_rows: int = 200) -> DataFrame:
    """Lower and upper limit of every measure per ``(lang, source)``.

    The limits lie ``spread`` interquartile ranges, and the measure's slack,
    outside the quartiles of the narrowest of source, language and corpus that
    has ``least_rows`` documents.
    """
    names = list(MEASURES)
    groups = cut(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]
        )
    )
    merged = lambda keys: groups.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names]
    )
    by_lang = merged(["lang"]).select(F.col("lang").alias("_lang"), F.struct("n", *names).alias("l"))
    everything = merged([]).select(F.struct("n", *names).alias("a"))
    level = groups.join(by_lang, groups["lang"].eqNullSafe(F.col("_lang"))).join(everything)
    enough = lambda m: (
        F.when(F.col("n") >= least_rows, F.col(m)).when(F.col("l.n") >= least_rows, F.col(f"l.{m}")).otherwise(F.col(f"a.{m}"))
    )
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(enough(m), F.lit(q))
    found = level.select("lang", "source", *[F.array(quartile(m, 0.25), quartile(m, 0.75)).alias(m) for m in names])
    limits = []
    for m, slack in MEASURES.items():
        low, high = F.get(m, 0), F.get(m, 1)
        reach = (high - low) * spread + slack
        limits.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m))
    return cut(found.select("lang", "source", *limits))


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """``(doc_id, counts, base_failed, kept)`` for every document of ``(doc_id, text, lang, source)``."""
    counted = cut(measure_text(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    measured = counted.withColumns(shares())
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    limits = adaptive_limits(measured.filter(~failed))
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(f"d.{m}").between(F.col(f"g.{m}.low"), F.col(f"g.{m}.high"))
    same = F.col("d.lang").eqNullSafe(F.col("g.lang")) & F.col("d.source").eqNullSafe(F.col("g.source"))
    return (
        measured.withColumn("base_failed", failed).alias("d").join(limits.alias("g"), same, "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return judge(documents(spark, data_dir))
