"""Quality rules, source mixing and personal data against plain Python."""

import re

import pytest
from pyspark.sql import functions as F

from keylog.llm import mixing, quality, sanitise
from tests.llm.rows import SCHEMA, corpus, with_clashes

BLANK = r"[\x20\x09-\x0D]"


def text_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_text_counts(spark):
    df, texts = corpus(spark)
    extra = {500: "x\nx\n\n \n#a |b\nx", 501: "a b c d e f a b c d e g", 502: "a a a a a a a"}
    texts |= extra
    df = df.union(spark.createDataFrame([(i, t, None, None, 0) for i, t in extra.items()], SCHEMA))
    for r in quality.judge(with_clashes(df)).collect():
        want = text_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_only_outliers_of_a_group_are_dropped(spark):
    plain = "these are ten plain words that any good text has"
    rows = [(i, f"{plain} {i}", "en", "x", 0) for i in range(50)] + [(99, "## ** || $$ %% && " * 2 + plain, "en", "x", 0)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, k in kept.items() if not k] == [99]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.judge(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert sanitise.find_private(empty).count() == 0


def filled(sizes, weights, epochs):
    """Clamp and share out again until no source exceeds its clamp."""
    clamped, total = {}, sum(sizes.values())
    while True:
        free = {s: w for s, w in weights.items() if s not in clamped}
        left = total - sum(clamped.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: epochs * sizes[s] for s in free if share[s] > epochs * sizes[s]}
        if not over:
            return clamped | share
        clamped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 20, "c": 3000, "d": 7}, {"a": 5}, {"a": 1, "b": 1, "c": 10**6, "d": 500, "e": 0}])
def test_water_filling(spark, sizes):
    weights = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    df = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.water_fill(df, 3.0).collect()}
    assert found == pytest.approx(filled(sizes, weights, 3.0))


def test_each_source_meets_its_target(spark, tmp_path):
    df, _ = corpus(spark, 300)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = mixing.document_mix(spark, str(tmp_path)).collect()
    again = mixing.document_mix(spark, str(tmp_path)).collect()
    assert sorted(rows) == sorted(again)
    source = {r.doc_id: r.source for r in df.collect()}
    for s in (None, "x", "y"):
        own = [r for r in rows if source[r.doc_id] == s]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert all(r.taken <= 3 * r.size for r in own)
    mixed = mixing.mixed_documents(with_clashes(df))
    assert mixed.columns == with_clashes(df).columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("n")).collect()}
    for s in (None, "x", "y"):
        own = [r for r in rows if source[r.doc_id] == s]
        assert abs(words[s] - own[0].target) <= max(r.size for r in own)


# Made-up personal data in the plainest form of each kind.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_entities_equal_plain_patterns(spark):
    import random

    rng = random.Random(3)
    parts = ["a", "b.", "@", "x@y", ".com", "-", "+", "1", "22", "4111 1111 1111 1111", "255", ".1.2.3", "256.", "1.1.1.1",
             " ", "é", "🙂", "+4", "(0)", "12345678", "_", "%", "\n"]
    texts = [None, "", "1" * 50_000, "x" * 50_000] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in sanitise.entities(df).select("doc_id", sanitise.spelled(F.col("spans")).alias("s")).collect():
        assert r.s == plain_spans(texts[r.doc_id])


def test_words_that_reveal_an_entity_are_taken_out(spark):
    # Made-up names and addresses: the rare name stands only beside this address.
    rows = [(i, f"note {i} from Zebulon at zeb@example.com about the weather") for i in range(4)]
    rows += [(i, f"report {i} about the weather from the north at noon") for i in range(10, 60)] + [(99, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    added = {r.doc_id: [s["value"] for s in r.added] for r in sanitise.find_private(df).collect()}
    assert added[0] == ["zebulon"] or set(added[0]) == {"zebulon", "note"}
    assert not any(added[i] for i in range(10, 60)) and added[99] == []
    text = {r.doc_id: r.text for r in sanitise.sanitised(with_clashes(df)).collect()}
    assert "[EMAIL]" in text[0] and "Zebulon" not in text[0] and "weather" in text[0]
    assert text[10] == dict(rows)[10] and text[99] is None


def test_words_beside_an_entity_seen_once_are_taken_out(spark):
    # Made-up names and addresses, each in a single text; a copy of a text adds no evidence.
    names = ["Zebulon", "Quentisha", "Oldroyd"]
    rows = [(i, f"report from {name} at {name[:3]}@example.com about the weather") for i, name in enumerate(names)]
    rows += [(3, rows[0][1])] + [(i, "report about the weather from the north at noon") for i in range(10, 13)]
    rows += [(i, f"report {i} about the weather from the north at noon") for i in range(100, 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    added = {r.doc_id: [s["value"] for s in r.added] for r in sanitise.find_private(df).collect()}
    assert {i: words for i, words in added.items() if words} == {0: ["zebulon"], 1: ["quentisha"], 2: ["oldroyd"], 3: ["zebulon"]}


def test_words_far_from_an_entity_are_judged(spark):
    # A made-up letter: the name stands in the greeting, the address in the signature.
    filler = "the weather from the north at noon " * 200
    rows = [(0, f"Dear Zebulon, {filler} zeb@example.com"), (1, filler)] + [(i, f"{filler} {i} dear") for i in range(100, 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.added for r in sanitise.find_private(df).collect()}
    assert [(s["value"], s["start"], s["end"]) for s in found[0]] == [("zebulon", 5, 12)]
    assert not any(words for i, words in found.items() if i)


def test_places_of_words_in_long_texts(spark):
    import random

    rng = random.Random(6)
    parts = ["word", "é", "🙂", " ", "\n", "it's", "x-1", "9", "a@b.example", "ß" * 30]
    texts = ["", "x" * 5000, None] + ["".join(rng.choice(parts) for _ in range(3000)) for _ in range(3)]
    df = sanitise.entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in df.select("text", "spans", sanitise.words_outside().alias("words")).collect():
        taken = [(s["start"], s["end"]) for s in r.spans]
        want = [(m.group().lower(), m.start(), m.end()) for m in re.finditer(r"[^\W\d_](?:[^\W_]|['-]){2,}", r.text or "")]
        want = [w for w in want if not any(w[1] < e and w[2] > s for s, e in taken)]
        assert [tuple(w) for w in r.words or []] == want
