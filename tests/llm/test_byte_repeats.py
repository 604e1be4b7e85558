"""Removal of repeated byte strings against a search of every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adtrail.llm import byte_repeats


def brute_force(documents, length):
    """Removed flags of every text; the rows come in the order of their ids."""
    seen, result = set(), []
    for _, text in documents:
        data = (text or "").encode()
        stays = [True] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                stays[i : i + length] = [False] * length
            seen.add(data[i : i + length])
        result.append(stays)
    return result


def test_boundaries_equal_common_prefixes():
    rng = np.random.default_rng(5)
    for size in (1, 2, 50, 400):
        data = rng.integers(97, 99, size).astype(np.uint8)
        ring = bytes(data) * (2 + 30 // size)
        order = byte_repeats.suffix_order(data, 12)
        texts = [ring[i : i + 12] for i in order]
        assert texts == sorted(texts)
        expected = [True] + [a != b for a, b in zip(texts, texts[1:])]
        assert byte_repeats.prefix_boundaries(data, order, 12).tolist()[1:] == expected[1:]


@pytest.mark.parametrize("common", [byte_repeats.COMMON_ANCHOR, 1])
def test_removes_what_brute_force_removes(spark, monkeypatch, common):
    monkeypatch.setattr(byte_repeats, "COMMON_ANCHOR", common)
    monkeypatch.setattr(byte_repeats, "BLOCK_BYTES", 4000)
    rng = random.Random(2)
    words = ["été", "a", "bb", "tree", "zz top", "—", "river"]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(4)]
    texts = [None, "", "short", "=" * 700, "=" * 500 + "ab" * 200, passages[0], passages[0]]
    for _ in range(40):
        parts = [" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(passages)[rng.randrange(90) :]]
        texts.append("".join(rng.sample(parts * 2, rng.randrange(1, 5))))
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id int, text string, spans string, lang int")
    got = {r.doc_id: r for r in byte_repeats.without_repeated_bytes(frame.repartition(5)).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), stays in zip(rows, brute_force(rows, 100)):
        data, row = (text or "").encode(), got[doc_id]
        assert bytes(row.kept) == bytes(b for b, s in zip(data, stays) if s), doc_id
        assert (row.n_bytes, row.n_removed) == (len(data), stays.count(False))
        assert row.n_spans == sum(not s and (i == 0 or stays[i - 1]) for i, s in enumerate(stays))
        assert row.lang == 1


def test_rows_without_or_with_repeated_ids(spark):
    text = "0123456789" * 11 + "tail"
    rows = [(None, text), (1, text), (1, text), (2, text + "!"), (None, None)]
    got = byte_repeats.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    counts = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got)
    # The text repeats itself every ten bytes, so it keeps its first ones only.
    inner = next(r.n_removed for r in got if r.doc_id == 1)
    assert counts == [(0, 0, 0), (0, 114, 0), (1, 114, inner), (1, 114, inner), (2, 115, 114)]
    empty = byte_repeats.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0
