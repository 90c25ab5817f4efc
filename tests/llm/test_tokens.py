"""Encoding, decoding and packing against the tokenizers library and plain bounds, on rows made up here."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from carflow.llm.bpe import LEAF, Encoder, decode_ids, encode_texts
from carflow.llm.packing import complete_bins, least_sequences, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "the", " and", "b", "'s", "'", " ", "  ", "\n", "\r", "\t", "é", " ", " ", "\x1c", "\x85", "1",
         "!", "日本", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(PATH)


def expected(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def found(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]


def test_mixed_texts_equal_the_library(encoder):
    pick = random.Random(5)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 40))) for _ in range(3000)] + [None, ""]
    assert found(encoder, texts) == [expected(encoder, x) for x in texts]
    assert found(encoder, []) == []


def test_long_runs_are_joined_exactly(encoder):
    pick = random.Random(6)
    size = 5 * LEAF + 7
    texts = ["a" * size, "é" * size, "\n" * size + "x", " " * size, "'" * size + "s", "1234567" * size,
             "".join(pick.choice("abcdeéßñ日") for _ in range(size)), "".join(pick.choice("ab1'é-") for _ in range(size)),
             "ab<|endoftext|>" * size]
    assert found(encoder, texts) == [expected(encoder, x) for x in texts]


def test_any_ids_decode_like_the_library(encoder):
    ids = np.random.default_rng(7).integers(0, 50257, 4000).astype(np.uint32)
    offsets = np.arange(0, 4001, 40)
    want = [encoder.tokenizer.decode(ids[a:a + 40].tolist(), skip_special_tokens=False) for a in offsets[:-1]]
    assert encoder.decode(ids, offsets).to_pylist() == want


def test_round_trip_in_spark(spark):
    rows = [(1, "Some text\n here", 9), (1, "Some text\n here", 9), (2, None, 9), (3, "", 9), (None, "x" * 9000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    texts = sorted(x[1] or "" for x in rows)
    assert sorted(x.decoded for x in encode_texts(docs, PATH, decode=True).collect()) == texts
    assert sorted(x.decoded for x in decode_ids(encode_texts(docs, PATH), PATH).collect()) == texts
    assert decode_ids(encode_texts(docs.limit(0), PATH), PATH).count() == 0


def test_search_places_every_piece():
    pick = np.random.default_rng(8)
    for low, high, n in ((1, 2048, 500), (300, 900, 90), (1000, 1100, 50), (2048, 2048, 7)):
        counts = np.bincount(pick.integers(low, high + 1, n), minlength=2049)
        placed, sequences = np.zeros_like(counts), 0
        for filling, times in complete_bins(counts, steps=500):
            assert sum(length * k for length, k in filling) <= 2048
            sequences += times
            for length, k in filling:
                placed[length] += k * times
        assert (placed == counts).all()
        assert least_sequences(counts) <= sequences <= 1.02 * max(least_sequences(counts), n / (2048 // low)) + 1


def test_search_beats_best_fit():
    # Best fit puts 6 with 4 and then needs three sequences; 6 3 1, 4 3 3 takes two.
    counts = np.bincount([5, 4, 4, 3, 2, 2], minlength=11)
    assert sum(n for _, n in complete_bins(counts, 10)) == 2


def test_packed_documents_have_no_gaps(spark, encoder):
    pick = random.Random(9)
    texts = [" ".join(pick.choice(["one", "two", "three"]) for _ in range(pick.choice([0, 3, 20, 40, 300]))) for _ in range(80)]
    rows = [(k, x, 1) for k, x in enumerate(texts)] + [(7, texts[7], 1), (90, None, 1)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset int"), PATH, 128).collect()
    ids = {k: [*expected(encoder, x), 0] for k, x, _ in rows}
    ends = {}
    for x in sorted(packed, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == ends.get(x.sequence_id, 0)
        ends[x.sequence_id] = x.offset + x.length
        part = ids[x.doc_id][x.start:x.start + x.length]
        assert len(part) == x.length and zlib.crc32(np.array(part, "<u4").tobytes()) == x.ids_crc32
    total = sum(len(ids[k]) for k, _, _ in rows)
    assert sum(ends.values()) == total and max(ends.values()) <= 128
    counts = np.bincount([x.length for x in packed], minlength=129)
    assert len(ends) <= least_sequences(counts, 128) + 1
