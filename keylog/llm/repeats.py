"""Passages that repeat over and over within a text, and the text with one copy of each.

A *run* is a stretch of words with a period: words that far apart are equal. Runs
are found with a dictionary of basic factors. Level by level, every stretch of
1, 2, 4, 8, ... words gets a number, equal stretches the same one. Where a stretch
comes again, and again as far behind, within twice its length each time, its
occurrences form an arithmetic progression whose step is a likely period. Such a
proposal is extended to both sides as long as the period holds, and proposals that
end up as the same run count once.

Stretches are compared within their text only, and those that occur once are left
out of the longer levels, so ordinary prose costs little more than its first levels.
Texts are taken together up to a limit of bytes; a longer text is taken alone.

Words are separated by ASCII white space. A null, empty or blank text has no words
and no runs. Every row is judged by itself, so repeated rows get equal results.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keylog.llm.common import chunks

RUNS = "array<struct<start: long, length: long, period: long>>"


def equal_numbers(keys: np.ndarray) -> np.ndarray:
    """Numbers from 1 for keys, equal for equal keys, and 0 for keys that occur once."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    number = np.cumsum(new)
    number[np.r_[new[1:], True] & new] = 0
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = number
    return out


def steps_to_next(place: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, how far behind it its stretch occurs next (0: never)."""
    order = np.argsort(number, kind="stable")
    at, same = place[order], number[order]
    again = same[1:] == same[:-1]
    steps = np.zeros(size, dtype=np.int64)
    steps[at[:-1][again]] = (at[1:] - at[:-1])[again]
    return steps


def proposals(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and likely periods, level by level, for word numbers that differ between texts."""
    size, length = len(words), 1
    number = equal_numbers(words)
    place = np.flatnonzero(number)
    while len(place):
        steps = steps_to_next(place, number[place], size)
        step = steps[place]
        near = (step > 0) & (step <= 2 * length)
        at, step = place[near], step[near]
        third = steps[at + step] == step
        at, step = at[third], step[third]
        # Neighbours with the same step lie in the same run; the first speaks for all.
        first = np.r_[True, (at[1:] != at[:-1] + 1) | (step[1:] != step[:-1])][: len(at)]
        yield at[first], step[first]
        # A stretch of twice the length occurs again only if both of its halves do.
        place = place[place + length < size]
        place = place[number[place + length] > 0]
        longer = equal_numbers(number[place] << 32 | number[place + length])
        number = np.zeros(size, dtype=np.int64)
        number[place] = longer
        place, length = place[longer > 0], 2 * length


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading entries of two arrays of equal length agree."""
    begin, step = 0, 16
    while begin < len(left):
        differ = np.flatnonzero(left[begin : begin + step] != right[begin : begin + step])
        if len(differ):
            return begin + int(differ[0])
        begin, step = begin + step, 2 * step
    return len(left)


def find_runs(words: np.ndarray, least_words: int = 6, least_copies: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, by start and period.

    A run has its smallest period, at least ``least_words`` words and at least
    ``least_copies`` periods (4 or more: fewer may not show as a progression), and no neighbouring word extends it.
    """
    found: dict[int, list[tuple[int, int]]] = {}
    for places, periods in proposals(words):
        for at, period in zip(places.tolist(), periods.tolist()):
            # Runs of one period overlap by less than that period, so a place before a run's last period is in that run only.
            known = found.setdefault(period, [])
            before = bisect_right(known, (at, len(words)))
            if before and at < known[before - 1][1] - period:
                continue
            end = at + period + matching(words[at:-period], words[at + period :])
            start = at - matching(words[:at][::-1], words[period : at + period][::-1])
            known.insert(before, (start, end))
    runs = {(a, b - a, p) for p, spans in found.items() for a, b in spans if b - a >= max(least_words, least_copies * p)}
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_runs(texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Number of words, runs, and the words that stay, joined by blanks, of each text."""
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    ends = np.cumsum([0, *map(len, words)])
    spelled = np.empty(ends[-1], dtype=object)
    spelled[:] = [word for part in words for word in part]
    number = pd.factorize(spelled)[0].astype(np.int64) if len(spelled) else np.zeros(0, dtype=np.int64)
    number += np.repeat(np.arange(len(words), dtype=np.int64) << 32, np.diff(ends))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in words]
    for start, length, period in find_runs(number):
        text = int(np.searchsorted(ends, start, side="right")) - 1
        runs[text].append((start - int(ends[text]), length, period))
    for part, own in zip(words, runs):
        kept = np.ones(len(part), dtype=bool)
        for start, length, period in own:
            kept[start + period : start + length] = False
        yield len(part), own, b" ".join(compress(part, kept) if own else part)


def repeats(text: str | Column) -> Column:
    """``n_words``, all ``runs`` and the ``collapsed`` text, in which only the first period of each run stays."""

    @F.arrow_udf(f"struct<n_words: long, runs: {RUNS}, collapsed: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            found = [row for _, part in chunks(batch) for row in text_runs(part)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for _, runs, _ in found], pa.list_(run)),
                    pa.array([kept for _, _, kept in found], pa.binary()).cast(pa.string()),
                ],
                ["n_words", "runs", "collapsed"],
            )

    return find(text)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Each document's runs: how many, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts, then the one with the smaller period.
    """
    spelled = F.transform("_r.runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    longest = F.array_min(F.transform("_r.runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    return (
        docs.select("doc_id", repeats("text").alias("_r"))
        .withColumn("_longest", longest)
        .select(
            "doc_id",
            F.size("_r.runs").cast("long").alias("n_runs"),
            F.col("_longest.s").alias("start"),
            (-F.col("_longest.l")).alias("length"),
            F.col("_longest.p").alias("period"),
            F.floor(-1000 * F.col("_longest.l") / F.col("_longest.p")).cast("long").alias("exponent_milli"),
            F.sha2(F.array_join(spelled, ""), 256).alias("runs_sha256"),
            F.sha2("_r.collapsed", 256).alias("collapsed_sha256"),
            F.col("_r.n_words").alias("n_words"),
        )
    )
