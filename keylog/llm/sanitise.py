"""Personal data, and the words of its document that give it away.

Four kinds of entities are found by pattern: e-mail addresses, IP addresses,
card numbers and phone numbers. Masking them is not enough where the words
around an entity identify it by themselves, as the name in a letter's greeting
does for the address in its signature. So the corpus is asked how much each word
of a document tells about each entity in it: the pointwise mutual information of word and entity over all documents, as a share
of the entity's own information content. Words above ``generalise_at`` are
replaced by a general term, and words above ``remove_at`` are removed.

Most entities occur in one text only, so their counts are smoothed by those of
what recurs: the mail domain, the network of an address or the first digits of
a number. Copies of a text count once. A word that hardly any other text holds
tells nearly all about an entity in its text, and is taken out. Documents without
an entity are never changed. Null texts have no spans and stay null. Repeated
rows get equal results; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.llm.common import cut, documents, packed, small_side, text_key

# Each kind's pattern, a string that every match holds or a pattern for it, and the general
# term that replaces it. Starting only where a run of the first class starts, and never giving
# back what was matched, finds the same as plain greedy patterns in linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
WORD = r"\p{L}[\p{L}\p{N}'-]{2,}+"
# Long texts are searched for words piece by piece, as finding places takes time that grows
# with the square of their number. No piece ends inside a word.
PIECE = r"(?s).{1,2000}+[\p{L}\p{N}'-]*+"

SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern as ``(kind, start, end, value)``, in code points."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = lambda a, m: a["at"] + F.char_length(m["gap"])
    span = lambda a, m: F.struct(
        F.lit(kind).alias("kind"), start(a, m).alias("start"), (start(a, m) + F.char_length(m["value"])).alias("end"), m["value"].alias("value")
    )
    return F.aggregate(
        F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap"))),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        # The text behind the last match is a gap without a match.
        lambda a, m: F.when(m["value"].isNull(), a).otherwise(
            F.struct(span(a, m)["end"].alias("at"), F.concat(a["spans"], F.array(span(a, m))).alias("spans"))
        ),
        lambda a: a["spans"],
    )


def entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: the entities of a text column, by kind and then by place."""
    col, none = F.col(text), F.array().cast(SPANS)
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    long_enough = lambda s, low, high: F.char_length(digits(s)).between(low, high)
    valid = {
        "ip": lambda s: s["value"].rlike(IP_PARTS),
        "card": lambda s: long_enough(s, 16, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: long_enough(s, 8, 15),
    }
    found = {
        "email": F.when(col.contains("@"), located(col, EMAIL, "email")),
        "ip": F.when(col.rlike(r"[0-9]\.[0-9]"), F.filter(located(col, IP, "ip"), valid["ip"])),
        "card": F.when(col.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), F.filter(located(col, CARD, "card"), valid["card"])),
        "phone": F.when(col.rlike(r"\+[0-9]"), F.filter(located(col, PHONE, "phone"), valid["phone"])),
    }
    return docs.withColumn("spans", F.concat(*[F.coalesce(found[k], none) for k in KINDS]))


def words_outside(text: str = "text") -> Column:
    """``(word, start, end)`` of all words of a text that lie outside its ``spans``."""

    def of_piece(p: Column) -> Column:
        inside = lambda w: F.exists(p["spans"], lambda s: (w["start"] < s["end"]) & (w["end"] > s["start"]))
        words = F.transform(
            located(p["value"], WORD, "word"),
            lambda w: F.struct(
                F.lower(w["value"]).alias("word"), (w["start"] + p["start"]).alias("start"), (w["end"] + p["start"]).alias("end")
            ),
        )
        return F.filter(words, lambda w: ~inside(w))

    overlapping = lambda p: F.filter("spans", lambda s: (s["start"] < p["end"]) & (s["end"] > p["start"]))
    pieces = F.transform(
        located(F.col(text), PIECE, "piece"),
        lambda p: F.struct(p["value"].alias("value"), p["start"].alias("start"), overlapping(p).alias("spans")),
    )
    return F.flatten(F.transform(pieces, of_piece))


def family(span: Column) -> Column:
    """What an entity shares with others: its mail domain, network or first six digits."""
    value = span["value"]
    return (
        F.when(span["kind"] == "email", F.lower(F.substring_index(value, "@", -1)))
        .when(span["kind"] == "ip", F.substring_index(value, ".", 3))
        .otherwise(F.substring(F.regexp_replace(value, "[^0-9]", ""), 1, 6))
    )


def entities_of_texts(texts: DataFrame) -> DataFrame:
    """``(content, entity, family, with_entity, with_family, leads)``: the entities of each text.

    ``with_entity`` and ``with_family`` count texts. Entities of one family that
    occur in no other text can't be told apart by counts, so a text has one row
    for all of them, with a null ``entity``. ``leads`` is 1 in one row per text and family.
    """
    named = F.transform("spans", lambda s: F.struct(F.xxhash64(s["kind"], s["value"]).alias("entity"), F.xxhash64(s["kind"], family(s)).alias("family")))
    held = cut(texts.select("content", F.explode(F.array_distinct(named)).alias("e")).select("content", "e.*"))
    values = held.groupBy("entity").agg(F.count("*").alias("with_entity"))
    families = held.select("content", "family").distinct().groupBy("family").agg(F.count("*").alias("with_family"))
    again = F.when(F.col("with_entity") > 1, F.col("entity")).alias("entity")
    rows = held.join(values, "entity").join(families, "family").select("content", again, "family", "with_entity", "with_family").distinct()
    first = F.row_number().over(Window.partitionBy("content", "family").orderBy("entity")) == 1
    return cut(rows.withColumn("leads", first.cast("int")))


def word_counts(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``(h, with_word)``: how many different texts hold each word, by its hash.

    ``copies`` has ``(content, n)`` for texts in several rows, which count a part each.
    """
    said = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(F.lower(w))))
    rows = docs.select(F.xxhash64("text").alias("content"), said.alias("said")).join(small_side(copies), "content", "left")
    part = F.lit(1.0) / F.coalesce("n", F.lit(1))
    return rows.select(part.alias("part"), F.explode("said").alias("h")).groupBy("h").agg(F.round(F.sum("part")).alias("with_word"))


def revealing_words(found: DataFrame, docs: DataFrame, generalise_at: float, remove_at: float) -> DataFrame:
    """``(content, h, action)``: words, by hash, that tell more about an entity of their text than the limits allow.

    ``found`` has ``content`` (a name of the text), ``spans`` and ``words`` per
    document. How many texts hold a word is counted over all of ``docs``.
    """
    rows = cut(found.groupBy("content").agg(F.count("*").alias("n")))
    total, copies = float(rows.count()), cut(rows.filter("n > 1"))
    said = F.array_distinct(F.transform("words", lambda w: F.xxhash64(w["word"])))
    texts = cut(found.filter(F.size("spans") > 0).select("content", "spans", said.alias("said")).dropDuplicates(["content"]))
    held = entities_of_texts(texts)

    # With every estimate at its highest, a word in more texts than this stays below the limit for any entity.
    highest = (F.col("with_entity") + 1) * F.pow(F.lit(total) / F.col("with_entity"), F.lit(1 - min(generalise_at, remove_at)))
    most = held.agg(F.max(highest)).first()[0] or 0.0
    rare = cut(word_counts(docs, copies).filter(F.col("with_word") <= most))
    pairs = texts.select("content", F.explode("said").alias("h")).join(rare, "h").join(held, "content")

    of_family, of_entity = Window.partitionBy("h", "family"), Window.partitionBy("h", "family", "entity")
    counted = pairs.withColumn("family_too", F.sum("leads").over(of_family)).withColumn(
        "entity_too", F.when(F.col("entity").isNull(), 1).otherwise(F.count("*").over(of_entity))
    )
    # Each estimate counts one more text, which is as likely to hold the entity as the wider estimate says.
    smoothed = lambda seen, wider: (F.col(seen) + wider) / (F.col("with_word") + 1)
    family_given_word = smoothed("family_too", F.col("with_family") / total)
    entity_given_word = smoothed("entity_too", family_given_word * F.col("with_entity") / F.col("with_family"))
    # No word tells more about an entity than the entity's own information content.
    content = F.log2(F.lit(total) / F.col("with_entity"))
    share = F.when(content > 0, 1 + F.log2(F.least(entity_given_word, F.lit(1.0))) / content)
    action = F.when(share >= remove_at, "removed").when(share >= generalise_at, "generalised")
    return counted.select("content", "h", action.alias("action")).filter("action is not null").groupBy("content", "h").agg(F.max("action").alias("action"))


def find_private(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """``(node, doc_id, spans, added)`` for every row of ``(doc_id, text)``.

    ``spans`` are the entities, ``added`` the words to generalise or remove.
    ``node`` names the row by id and text.
    """
    docs = docs.select("doc_id", "text")
    keyed = entities(docs).withColumns({"node": text_key("doc_id", "text"), "content": F.xxhash64("text")})
    words = F.when(F.size("spans") > 0, words_outside())
    found = cut(keyed.withColumn("words", words).select("node", "content", "doc_id", "spans", "words"))
    holding = found.filter(F.size("spans") > 0)
    revealing = cut(revealing_words(found, docs, generalise_at, remove_at))
    added = (
        holding.select("node", "content", F.explode("words").alias("w"))
        .select("node", "content", "w.*", F.xxhash64("w.word").alias("h"))
        .join(revealing, ["content", "h"])
        .groupBy("node", "start", "end").agg(F.max("action").alias("kind"), F.first("word").alias("value"))
        .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end", "value"))).alias("added"))
    )
    return found.join(added, "node", "left").select("node", "doc_id", "spans", F.coalesce("added", F.array().cast(SPANS)).alias("added"))


def masked(text: str, spans: Column) -> Column:
    """A text with its spans replaced: entities and generalised words by a general term, others by nothing.

    Of overlapping spans the first is replaced.
    """
    col = F.col(text)
    general = lambda s: F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[TERM]").otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    )
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(s["start"] < a["at"], a).otherwise(
            F.struct(
                s["end"].alias("at"),
                F.concat(a["out"], F.substr(col, a["at"] + 1, s["start"] - a["at"]), general(s)).alias("out"),
            )
        ),
        lambda a: F.concat(a["out"], F.substr(col, a["at"] + 1)),
    )
    return F.when(F.size(spans) > 0, done).otherwise(col)


def sanitised(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with personal data and what reveals it taken out of ``text``."""
    private = find_private(docs, **limits).filter(F.size("spans") > 0)
    spans = cut(private.select("node", F.concat("spans", "added").alias("found")).dropDuplicates(["node"]))
    rows = packed(docs, text=F.col("text"), node=text_key("doc_id", "text")).join(spans, "node", "left")
    text = F.when(F.col("found").isNotNull(), masked("text", F.col("found"))).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spans_of: DataFrame) -> DataFrame:
    """Counts of each kind of entity, and all spans, per document."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans_of.select(
        "doc_id", *[count(k) for k in KINDS],
        F.sha2(spelled(F.col("spans")), 256).alias("base_sha256"),
        spelled(F.concat("spans", "added")).alias("spans"),
    )


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data, and the words that reveal it, in every document."""
    return document_private_data(find_private(documents(spark, data_dir)))
