"""BPE ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random
import string

import pytest
import tiktoken

from arcmirror.llm.bpe import PATTERN, Merger, encode_documents, read_ranks, token_digests

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

TEXTS = ["", None, " ", "a \n b", "x!\x1cb  c\x85 d", "\n  foo  \n", "it's 'll  don't\tz q", "a  b \n c",
         "ça va ٣٤ 12ab", "日本語のテキスト。", "a" * 3001, "ab" * 700 + " x", "🙂🙂 ok", "<|endoftext|>", "\x1c \x1f a", "à la carte",
         "word " * 4000, "aaaa aaa aa a", "\u0000 zero"]


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANK_FILE), special_tokens={})


def test_same_ids_as_tiktoken_and_exact_round_trip(spark, encoding):
    rows = [(k, text, "other") for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], None)]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), RANK_FILE).collect()
    assert len(got) == len(rows)
    for row in got:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == encoding.encode_ordinary(text), repr(text[:40])
        assert bytes(row.decoded) == text.encode()


def test_long_pieces(spark, encoding):
    """Unbroken runs of letters, made up for the test."""
    rng = random.Random(4)
    alphabets = ["ab", "etaoin", string.ascii_letters, "éèñøßжщю", "日本語中文字", "=-_/&", string.ascii_lowercase + "é語"]
    texts = ["".join(rng.choices(letters, k=size)) for letters in alphabets for size in (65, 300, 8000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_documents(table, RANK_FILE).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id]), texts[row.doc_id][:40]
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_a_merge_holds_few_bytes(encoding, monkeypatch):
    """Many pieces of some length, made up for the test, merge a part at a time."""
    rng = random.Random(8)
    pieces = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(5000)]
    merger, sizes = Merger(read_ranks(RANK_FILE)), []
    merge = merger.merge
    monkeypatch.setattr(merger, "merge", lambda parts: sizes.append(sum(map(len, parts))) or merge(parts))
    assert merger.encode(pieces).to_pylist() == [encoding.encode_ordinary(piece) for piece in pieces]
    assert sum(sizes) == 300_000
    assert max(sizes) <= 110_000


def test_a_million_letters(spark):
    text = "".join(random.Random(6).choices(string.ascii_lowercase, k=1_000_000))
    row = encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANK_FILE).first()
    assert bytes(row.decoded) == text.encode()
    assert len(row.ids) < len(text)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).count() == 0


def test_stored_documents(spark, encoding):
    import hashlib

    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in token_digests(spark, tables).collect():
        ids = encoding.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
