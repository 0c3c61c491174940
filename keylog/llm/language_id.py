"""Language identification in two steps: the family first, then the language within it.

Families differ a lot and are told apart first. Within a family, one-versus-one
linear support vector machines separate the languages, each trained on two of
them alone, so that close relatives get weights of their own. Both steps see
how often letter sequences of one to three characters occur in the whole text,
and nothing else.

Texts that are null or have no letters are ``und`` with score 0. So is every
text if there is no labelled one to learn from. Languages missing from
``FAMILIES`` are families of their own. Repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keylog.llm.common import chunks, cut, documents, packed, small_side

# Widely spoken languages by family, as ISO 639-1 codes.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

UNKNOWN = "und"
FEATURES = 4096
# Labelled texts to learn from, per language.
SAMPLE = 300


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_counts(texts: list[str]) -> np.ndarray:
    """Hashed counts of the letter sequences of each text, scaled to length 1; zero for texts without letters."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])
    codes = np.where(letters()[codes], codes, np.uint32(0))
    # Of several blanks in a row, one is enough to mark where words begin and end.
    keep = (codes[1:] != 0) | (codes[:-1] != 0)
    owner, codes = owner[keep] * FEATURES, codes[1:][keep]
    counts = np.zeros(len(texts) * FEATURES)
    key = np.zeros(len(codes), dtype=np.uint32)
    for n in range(3):
        key = (key + np.r_[codes[n:], np.zeros(min(n, len(codes)), dtype=np.uint32)]) * np.uint32(0x9E3779B1)
        visible = codes != 0 if n == 0 else slice(None)
        place = owner + ((key ^ (key >> np.uint32(15))) % FEATURES)
        counts += np.bincount(place[visible], minlength=len(counts))
    features = np.sqrt(counts.reshape(len(texts), FEATURES))
    found = np.bincount(owner // FEATURES, codes != 0, minlength=len(texts)) > 0
    return features / np.maximum(np.linalg.norm(features, axis=1, keepdims=True), 1e-9) * found[:, None]


def train_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, epochs: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine for labels +1 and -1, by dual coordinate descent."""
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norm = np.einsum("ij,ij->i", x, x)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            if norm[i] > 0:
                step = np.clip(alpha[i] - (y[i] * (weights @ x[i]) - 1) / norm[i], 0, cost) - alpha[i]
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights


@dataclass
class Duels:
    """One-versus-one machines between classes; the class that wins most duels is chosen."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duels:
        names = sorted(set(labels))
        pairs = list(combinations(range(len(names)), 2))
        machines = []
        for a, b in pairs:
            rows = np.isin(labels, [names[a], names[b]])
            machines.append(train_svm(x[rows], np.where(labels[rows] == names[a], 1.0, -1.0)))
        return cls(names, pairs, np.array(machines).T if machines else None)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the chosen class, and how surely it won its closest duel (0 to 1)."""
        wins, closest = np.zeros((len(x), len(self.names))), np.ones((len(x), len(self.names)))
        margins = x @ self.weights if self.pairs else np.zeros((len(x), 0))
        for (a, b), margin in zip(self.pairs, margins.T):
            sure = 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))
            for k, s in ((a, sure), (b, 1 - sure)):
                wins[:, k] += s >= 0.5
                closest[:, k] = np.minimum(closest[:, k], s)
        best = (wins + closest / 2).argmax(axis=1)
        return best, closest[np.arange(len(x)), best]


@dataclass
class LanguageModel:
    """Duels between families, and between the languages of each family."""

    families: Duels
    languages: list[Duels]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        family = np.array([FAMILY_OF.get(lang, lang) for lang in labels])
        families = Duels.fit(x, family)
        return cls(families, [Duels.fit(x[family == f], labels[family == f]) for f in families.names])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        x = letter_counts(texts)
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        family, sure = self.families.choose(x) if self.languages else (np.full(len(texts), -1), scores)
        for f, duels in enumerate(self.languages):
            rows = np.flatnonzero((family == f) & x.any(axis=1))
            language, surely = duels.choose(x[rows])
            names[rows], scores[rows] = np.array(duels.names, dtype=object)[language], sure[rows] * surely
        return names.tolist(), scores


def packed_counts(row: np.ndarray) -> bytes:
    """The places and values of a text's letter counts that aren't zero."""
    place = np.flatnonzero(row)
    return place.astype("<u2").tobytes() + row[place].astype("<f4").tobytes()


def unpack_counts(packed: bytes, row: np.ndarray) -> None:
    """Put packed letter counts into ``row``, which holds zeros."""
    n = len(packed) // 6
    row[np.frombuffer(packed, dtype="<u2", count=n)] = np.frombuffer(packed, dtype="<f4", offset=2 * n)


def train(labelled: DataFrame, per_language: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language of ``(doc_id, text, lang)`` rows.

    The sample is drawn by a hash of the id. Texts become counts on the
    executors, so what is collected doesn't depend on their length.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.filter("lang is not null").select("doc_id", "lang")
        .withColumn("_n", F.row_number().over(drawn)).filter(F.col("_n") <= per_language).select("doc_id", "lang")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in chunks(batch.column("text")):
                rows = [packed_counts(row) for row in letter_counts(part)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(start, len(part)), pa.array(rows, pa.binary())], ["lang", "counts"])

    chosen = small_side(cut(chosen))
    sample = labelled.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", "text").mapInArrow(count, "lang string, counts binary")
    rows = sample.orderBy("lang", "counts").toArrow()
    labels = np.array(rows.column("lang").to_pylist(), dtype=object)
    x = np.zeros((len(labels), FEATURES), dtype=np.float32)
    for row, counts in zip(x, rows.column("counts")):
        unpack_counts(counts.as_py(), row)
    seen = x.any(axis=1)
    if not seen.all():
        x, labels = x[seen], labels[seen]
    return LanguageModel.fit(x, labels) if len(x) else LanguageModel(Duels([]), [])


def predicted(text: str | Column, model: LanguageModel) -> Column:
    """``(lang_pred, score)`` of a text column."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for _, part in chunks(batch):
                found = model.predict(part)
                names += found[0]
                scores.append(found[1])
            columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores))]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(text)


def in_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language can't be told, after learning from their own labels."""
    rows = packed(docs, found=predicted("text", train(docs)))
    return rows.filter(F.col("found.lang_pred") != UNKNOWN).select("row.*")


def held_out() -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, after learning from those not held out."""
    docs = documents(spark, data_dir)
    model = train(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), predicted("text", model).alias("_p")).select(
        "doc_id", "held_out", "_p.lang_pred", "_p.score"
    )
