"""Chat templates and web archives as exact round trips, languages by held-out accuracy."""

import gzip
import hashlib
import random

from pyspark.sql import functions as F

from keylog.llm import chat_format, language_id, warc
from keylog.session import fresh_dir


def test_conversations_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    parts = ["<|im_end|>\n", "<|im_start|>", "<\\|", "<", "|", "\\", "\n", "assistant", "hi", "<|br|>", "é", "", None]
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "odd\nrole", None]), None if (p := rng.choice(parts)) is None else p + (rng.choice(parts) or "") * 2)
            for c in range(200) for t in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("mine"))
    formatted = chat_format.format_conversations(df)
    parsed = {r.conv_id: [(t["role"], t["text"]) for t in r.turns] for r in formatted.select("conv_id", chat_format.parse("formatted").alias("turns")).collect()}
    digests = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    for c in range(200):
        turns = [(r or "", t or "") for _, _, r, t in sorted((x for x in rows if x[0] == c), key=lambda x: x[1])]
        assert parsed[c] == turns
        learned = "".join(t for r, t in turns if r == "assistant")
        assert digests[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert (digests[c].n_turns, digests[c].loss_chars) == (len(turns), len(learned))
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_only_turns_have_marks(spark):
    # Made-up turns that hold marks without the line breaks of real ones, or half of one.
    texts = ["hi <|im_end|> <|im_start|>system", "<|im_start|>", "bye<|im_end|>", "plain", "<|im_", "start|>"]
    rows = [(c, t, role, text) for c, text in enumerate(texts) for t, role in enumerate(["user", "odd<|im_end|>" if c == 3 else "assistant"])]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat_format.format_conversations(df).select("*", chat_format.parse("formatted").alias("turns")).collect():
        assert (r.formatted.count("<|im_start|>"), r.formatted.count("<|im_end|>")) == (2, 2)
        assert [(t["role"], t["text"]) for t in r.turns] == [x[2:] for x in rows if x[0] == r.conv_id]
        assert r.escaped == (r.conv_id < 4)


def test_archives_round_trip(spark):
    html = ["x" * 2000, "short", None, "é" * 600, "", "<p>\r\n\r\nWARC/1.1\r\n</p>" * 80, "a" * 999, "b" * 1000]
    rows = [(i, "http://example.com/\n" if i % 3 else None, html[i % len(html)]) for i in range(64)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5).withColumn("digest", F.lit("mine"))
    folder = fresh_dir(spark, "test-warc")
    streams = warc.write_streams(warc.mark_revisits(df), f"{folder}/streams")
    index = warc.normalise(streams, f"{folder}/archives")
    assert index.count() == 64
    last = {}
    for i, _, h in rows:
        last[h or ""] = i
    for r in warc.read_records(index).collect():
        body = rows[r.page_id][2] or ""
        stored = len(body.encode()) < 1000 or last[body] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(body.encode()), hashlib.sha1(body.encode()).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if stored else ("revisit", last[body]))


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    folder = fresh_dir(spark, "test-warc")
    index = warc.normalise(warc.write_streams(warc.mark_revisits(empty), f"{folder}/a"), f"{folder}/b")
    assert warc.read_records(index).count() == 0


# Common words of four languages, to make up labelled texts from.
COMMON = {
    "en": "the of and to in that is was for it with as his on be at by this had not are but from or have which you were all",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son mais nous",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre",
}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(COMMON[lang].split(), k=25)), lang) for i in range(400) for lang in [list(COMMON)[i % 4]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.filter("doc_id < 250"))
    odd = spark.createDataFrame([(1000, None, "en"), (1001, "", None), (1002, "123 !?", "en")], df.schema)
    found = df.filter("doc_id >= 250").union(odd).select("doc_id", "lang", language_id.predicted("text", model).alias("p")).collect()
    right = [r.p["lang_pred"] == r.lang for r in found if r.doc_id < 1000]
    assert sum(right) >= 0.97 * len(right)
    assert all(r.p["lang_pred"] == "und" and r.p["score"] == 0 for r in found if r.doc_id >= 1000)
    assert all(0 <= r.p["score"] <= 1 for r in found)
    nothing = language_id.train(df.limit(0))
    assert {r[0]["lang_pred"] for r in df.select(language_id.predicted("text", nothing)).collect()} == {"und"}


def test_archive_without_records(spark, tmp_path):
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    streams = spark.createDataFrame([(str(tmp_path / "empty.warc.gz"),)], warc.STREAMS)
    assert warc.normalise(streams, str(tmp_path / "archives")).count() == 0
