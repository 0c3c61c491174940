"""Conversations brought back to a sound structure by the cheapest edits, with an audit of them.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation that end with an assistant turn. Each row of a
conversation is kept (K, free), given the role user or assistant (R, 1) or deleted
(D, 2), and turns without text may be inserted anywhere (I, 5). Blank rows and
repetitions of an earlier row must be deleted; a row whose text breaks off costs 5
more unless it is deleted. Of equally cheap audits the alphabetically first is taken.

What a row can do depends only on its role and fault, so equal neighbours form a
run. The cost of going on from each state is carried backwards over whole runs, by
binary powers of the run's transition in min-plus algebra, which are remembered. A
second walk, forwards, unrolls the runs and chooses the edits.

Tasks hold a few bytes for each row of a conversation, never its texts: a first pass
over the sorted rows writes the audits, and a second one applies them while the
texts stream by. Rows are ordered by turn (null first), then by role and text. A null
role or text counts as one blank; a null conversation id is a conversation too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keylog.llm.common import cut
from keylog.session import shuffle_partitions

# States of a conversation by its last turn, and the state after a turn of each role's initial.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER = {"s": {BEGIN: SYSTEM}, "u": {BEGIN: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The role that an inserted turn, or one with a new role, must have in each state.
WANTED = {BEGIN: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
NEXT = {state: AFTER[role[0]][state] for state, role in WANTED.items()}

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
NEVER = 1 << 60

# A row's symbol is its role's initial, a capital if the text breaks off, or one of these.
GONE, OTHER = "-", "o"

Matrix = tuple[tuple[int, ...], ...]
Costs = tuple[int, ...]


def edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of what can be done with a row, in order of the letters."""
    yield "D", DELETE, state
    if symbol != GONE:
        extra = BROKEN_OFF if symbol.isupper() else 0
        kept = AFTER.get(symbol.lower(), {}).get(state)
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, NEXT[state]


def with_inserts(costs: list[int]) -> Costs:
    """Costs of going on from each state when turns may be inserted first."""
    for _ in STATES:
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in STATES]
    return tuple(costs)


AT_END = with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=4096)
def transition(symbol: str, power: int) -> Matrix:
    """Least cost from state to state over ``2 ** power`` rows with one symbol."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(a + half[m][to] for m, a in enumerate(row)) for to in STATES) for row in half)
    columns = []
    for to in STATES:
        columns.append(with_inserts([min((c for _, c, after in edits(symbol, s) if after == to), default=NEVER) for s in STATES]))
    return tuple(zip(*columns))


def before(symbol: str, rows: int, after: Costs) -> Costs:
    """Costs of going on before ``rows`` rows with one symbol, given those after them."""
    power = 0
    while rows:
        if rows & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in transition(symbol, power))
        rows, power = rows >> 1, power + 1
    return after


def audit(symbols: Iterable[str], block: int = 1024) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the alphabetically first if there are several."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    costs = [AT_END]
    for symbol, rows in reversed(runs):
        costs.append(before(symbol, rows, costs[-1]))
    costs.reverse()
    letters, state = [], BEGIN
    for (symbol, rows), after in zip(runs, costs[1:]):
        while rows:
            # Costs before each row of the next block, the last one first.
            part = min(rows, block)
            rows -= part
            steps = [before(symbol, rows, after)]
            for _ in range(part):
                steps.append(before(symbol, 1, steps[-1]))
            for following, here in zip(steps[-2::-1], steps[:0:-1]):
                state = choose(symbol, state, here, following, letters)
    while AT_END[state]:
        letters.append("I")
        state = NEXT[state]
    return costs[0][BEGIN], "".join(letters)


def choose(symbol: str, state: int, here: Costs, following: Costs, letters: list[str]) -> int:
    """Append the first letters of the cheapest way over one row, and return the state after it."""
    while True:
        ways = {letter: after for letter, cost, after in edits(symbol, state) if cost + following[after] == here[state]}
        if INSERT + here[NEXT[state]] == here[state]:
            ways["I"] = NEXT[state]
        letter = min(ways)
        letters.append(letter)
        state = ways[letter]
        if letter != "I":
            return state


FAULTS = ("blank", "duplicate", "truncated")
REPORT = pa.schema(
    [("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")], ("audit", pa.string())]
)
TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def spark_schema(schema: pa.Schema) -> str:
    """An Arrow schema of numbers and strings as Spark spells it."""
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def stream(rows_to_rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, size: int = 1000):
    """A function over rows, as ``mapInArrow`` wants it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_to_rows(row for b in batches for row in zip(*[column.to_pylist() for column in b.columns]))
        while part := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return run


def in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations, one after another, their rows by turn."""
    turn = F.col("turn").asc_nulls_first()
    whole = rows.repartition(shuffle_partitions(rows.sparkSession), "conv_id")
    return whole.sortWithinPartitions("conv_id", *first, turn, "role", "text")


def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and audit of each conversation, from ``(conv_id, turn, initial, name, blank, broken off)`` in order."""
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        seen, symbols, counts = set(), bytearray(), dict.fromkeys((*FAULTS, "illegal"), 0)
        first_turn = last_turn = last = None
        n_turns = 0
        for _, turn, initial, name, blank, broken_off in own:
            fault = "blank" if blank else "duplicate" if name in seen else "truncated" if broken_off else None
            seen.add(name)
            if fault:
                counts[fault] += 1
            # Turns ascend, so a number that differs from the last one is new.
            if turn is not None and turn != last_turn:
                first_turn, last_turn, n_turns = turn if first_turn is None else first_turn, turn, n_turns + 1
            counts["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            symbol = initial if initial in AFTER else OTHER
            symbols += (GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol).encode()
        cost, letters = audit(map(chr, symbols))
        yield conversation, last_turn - first_turn + 1 - n_turns if n_turns else 0, *counts.values(), cost, letters


def apply_audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns, from ``(conv_id, audit, role, text)`` with each conversation's audit ahead of its rows."""
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        letters, state, position = next(own)[1], BEGIN, 0
        for letter in letters:
            role, text = (WANTED[state], "") if letter == "I" else next(own)[2:]
            if letter == "D":
                continue
            role = WANTED[state] if letter == "R" else role
            yield conversation, position, role, text
            state, position = AFTER[role[0]][state], position + 1


def digests(turns: Iterator[tuple]) -> Iterator[tuple]:
    """SHA-256 of each conversation's ``role:text`` lines."""
    for conversation, own in groupby(turns, key=lambda row: row[0]):
        total = sha256()
        for _, position, role, text in own:
            total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conversation, total.hexdigest()


def whole_rows(turns: DataFrame) -> DataFrame:
    """Conversation rows with a blank for a missing role or text."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation: gaps in its turns, its faults, and cost and letters of its repair."""
    described = in_order(whole_rows(turns)).select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        F.xxhash64("role", "text").alias("name"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken_off"),
    )
    return described.mapInArrow(stream(reports, REPORT), spark_schema(REPORT))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)`` of the repaired conversations; ``audits`` are their reports."""
    rows = whole_rows(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = in_order(both, F.col("audit").isNull()).select("conv_id", "audit", "role", "text")
    return ordered.mapInArrow(stream(apply_audits, TURNS), spark_schema(TURNS))


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repair report of each conversation with a digest of the repaired one.

    ``conversations`` may name in ``conv_id`` those to report even if they have no rows: they are sound as they are.
    """
    found = cut(repair_reports(turns))
    # The repaired turns of a conversation follow one another, so they are digested as they come.
    hashed = repaired_turns(turns, found).mapInArrow(stream(digests, DIGESTS), spark_schema(DIGESTS))
    same = lambda other: F.col("conv_id").eqNullSafe(other)
    out = found.join(hashed.withColumnRenamed("conv_id", "_id"), same(F.col("_id")), "left").drop("_id")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
        out = named.join(out, same(F.col("_id")), "left").withColumn("conv_id", F.col("_id")).drop("_id")
    nothing = F.lit(sha256(b"").hexdigest())
    counts = [F.coalesce(F.col(f.name), F.lit(0)).alias(f.name) for f in REPORT if f.name not in ("conv_id", "audit")]
    return out.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )
