"""Small made-up corpora: plain texts with planted copies, leaks, personal data and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeghiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)) + "."


def corpus(spark, n: int = 60, seed: int = 5):
    """``n`` random documents, copies and near copies of the first ones, and odd rows."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(12, 90)) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " tail", "new head " + texts[1], texts[2]]
    texts += [None, "", " \n\t", "one", "one", "ünï cödé 🙂 " + texts[3], "a b c d " * 400]
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "x", "x", "y")[i % 4], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), dict((r[0], r[1]) for r in rows)


def with_clashes(df):
    """The same rows with more columns, named as an operator might name its own."""
    from pyspark.sql import functions as F

    return df.withColumns({c: F.lit("mine") for c in ("node", "size", "place", "whole", "_copies", "spans", "_node")})
