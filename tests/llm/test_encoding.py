"""BPE, packing: against the tokenizers library, exact round trips and bounds.  All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm import bpe, packing

ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\n x", "it's 12 <|endoftext|> né 日本 \u3000!", "ab" * 3000, "word " * 3000, "\x1c\x85 .", "a", "a"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def test_ids_equal_the_library_and_decode_back(spark, library):
    rng = random.Random(5)
    bits = ["the", " ", "  ", "\n", "'s", "é", "ß", "日", "7", "<|endoftext|>", "\u2003", "!", "Zebra"]
    texts = ODD_TEXTS + ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(500)]
    vocabulary = bpe.read_vocabulary(spark)
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    encoded = rows.select("i", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    got = encoded.select("i", "ids", bpe.decode(F.col("ids"), vocabulary).alias("text")).collect()
    for row in got:
        assert row.ids == library.encode(texts[row.i] or "", add_special_tokens=False).ids
        assert row.text == (texts[row.i] or "")


def test_pieces_cover_documents_and_sequences_have_no_gaps(spark, library):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, piece int")
    packed = packing.pack_texts(rows.unionByName(rows.limit(3))).toPandas()
    for i, text in enumerate(ODD_TEXTS[3:], 3):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4")
        parts = packed[packed.doc_id == i].sort_values("piece")
        assert parts.length.sum() == len(ids) and (parts.length[1:] == 1024).all()
        assert list(parts.start) == [0, *parts.length.cumsum()[:-1]]
        for p in parts.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    assert packing.pack_texts(rows.limit(0)).count() == 0


def test_exchange_repacks_and_stays_near_the_bound(spark):
    rng = random.Random(1)
    rows = [(i, 0, 0, rng.randrange(1, 1025), 0) for i in range(3000)]
    packed = packing.pack(spark.createDataFrame(rows, packing.PIECES), group_pieces=300)
    assert packed.count() == 3000
    used = packed.select("sequence_id").distinct().count()
    least = packing.bins_needed(np.array([r[3] for r in rows]), 1024)
    assert least <= used <= 1.01 * least


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        assert packing.bins_needed(lengths, 100) <= packing.best_fit_decreasing(lengths, 100)[0].max() + 1
    assert packing.bins_needed(np.array([51] * 7), 100) == 7
