"""Conversations as one training text each, proven by reading them back.

The template marks every turn::

    <|im_start|>role
    text<|im_end|>

A conversation is rendered as it is, and the result is parsed again. Where the
recovered turns differ from the source, or the result holds other marks than one
start and one end a turn, its texts are escaped: a backslash goes into every
``<|``, which the parser takes out again. Whatever the texts hold, the recovered
turns are then the source's, and a tokenizer that knows the marks sees no others.

A null text or role is empty. Turns are ordered by turn number, then role and
text; null turn numbers come first and repeated rows stay. A conversation is
one output row, so it has to fit a task; rows without a conversation id form one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
END_PATTERN = r"<\|im_end\|>\n"
# What a chat tokenizer takes for a mark, wherever it stands.
MARK = r"<\|im_(?:start|end)\|>"
# A line break inside a role, which otherwise ends there.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def render(turns: str, change) -> Column:
    """The text of an array of ``(role, text)`` turns, with ``change`` applied to roles and texts."""
    role = lambda t: F.replace(change(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK))
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), role(t), F.lit("\n"), change(t["text"]), F.lit(END))), ""
    )


def marked_turns(rendered: str) -> Column:
    """Split a rendered text at its marks into ``(role, text)``, both still escaped."""
    parts = F.split(rendered, END_PATTERN)
    body = lambda p: F.substr(p, F.lit(len(START) + 1))
    role = lambda p: F.substring_index(body(p), "\n", 1)
    return F.transform(
        F.slice(parts, F.lit(1), F.size(parts) - 1),
        lambda p: F.struct(
            role(p).alias("role"), F.substr(body(p), F.char_length(role(p)) + 2).alias("text")
        ),
    )


def parse(rendered: str) -> Column:
    """The ``(role, text)`` turns of a rendered text."""
    return F.transform(
        marked_turns(rendered),
        lambda t: F.struct(
            unescape(F.replace(t["role"], F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(t["text"]).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, escaped)`` of ``(conv_id, turn, role, text)`` rows.

    Fails if a conversation's turns can't be recovered from its text.
    """
    whole = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", whole("role"), whole("text")))).alias("_rows")
    )
    source = F.transform("_rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = gathered.select("conv_id", source.alias("_turns")).withColumn("_plain", render("_turns", lambda c: c))
    more_marks = F.regexp_count("_plain", F.lit(MARK)) != 2 * F.size("_turns")
    checked = plain.withColumn("escaped", more_marks | (parse("_plain") != F.col("_turns"))).withColumn(
        "formatted", F.when(F.col("escaped"), render("_turns", escape)).otherwise(F.col("_plain"))
    )
    lost = F.raise_error(F.lit("a conversation can't be recovered from its formatted text"))
    return checked.select(
        "conv_id",
        F.when(~F.col("escaped") | (parse("formatted") == F.col("_turns")), F.col("formatted")).otherwise(lost).alias("formatted"),
        "escaped",
    )


def loss_segments(rendered: str, trained_role: str = "assistant") -> Column:
    """Consecutive ``(text, loss)`` segments that make up a rendered text; only trained texts bear loss."""
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(
        F.transform(
            marked_turns(rendered),
            lambda t: F.array(
                segment(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
                segment(t["text"], t["role"] == trained_role),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation holds: its turns, and the text that bears loss."""
    learned = F.transform(F.filter("_segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    spelled = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumns({"_turns": parse("formatted"), "_segments": loss_segments("formatted")})
        .withColumn("_learned", F.array_join(learned, ""))
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(spelled, ""), 256).alias("turns_sha256"),
            F.char_length("_learned").cast("long").alias("loss_chars"),
            F.sha2("_learned", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
        )
    )
