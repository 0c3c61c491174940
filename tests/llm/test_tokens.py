"""Token counts and token files against the tokenizers library itself."""

import os
import random
import zlib

import numpy as np
import pytest

from keylog.llm.token_counts import RankMerger, token_count
from keylog.llm.token_files import Encoder, token_file_index
from tests.llm.rows import SCHEMA, corpus, with_clashes

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_counts_equal_the_library_on_random_strings(library):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "​", "a", "aaaaaaa", "é", "日本", "🙂", "'s", "1", "22",
             "<|endoftext|>", ".", "!!", "_", "the", "The", "\r\n", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert RankMerger(FILE).count(texts) == want


def test_count_column_handles_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id long, text string")
    assert [r[0] for r in df.orderBy("doc_id").select(token_count("text", FILE)).collect()] == [0, 0, 1]


def test_token_files_round_trip(spark, library):
    df, texts = corpus(spark)
    found = {r.doc_id: r for r in token_file_index(with_clashes(df), FILE).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert not found


def test_no_documents_give_no_rows(spark):
    assert token_file_index(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_rare_words_are_encoded_together(library, monkeypatch):
    tokens = Encoder(FILE)
    asked = []
    ids = tokens.ids
    monkeypatch.setattr(tokens, "ids", lambda texts: asked.extend(texts) or ids(texts))
    # Made up: words that no corpus holds, odd blanks and the tokenizer's own control string.
    texts = [" ".join(f"wörd{i}\n" for i in range(400)), "", " ", "  a b", "a\n\n b \t c", "x <|endoftext|> y", "é 漢字 😀 x  y"]
    assert [np.frombuffer(found, "<i4").tolist() for found in tokens.encode(texts)] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert len(asked) < 30
