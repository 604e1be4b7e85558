"""Near copies, repeated passages and fingerprints against brute force.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adtrail.llm import simhash, spotsigs, substrings


def _texts(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=55))
    base = [" ".join(rng.choices(words, k=200)) for _ in range(8)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(20 + i, base[i % 8] + " tail") for i in range(12)]
    rows += [(40 + i, " ".join(rng.choices(words, k=30)) + "\n" + passage + " " + " ".join(rng.choices(words, k=20))) for i in range(10)]
    rows += [(60, None), (61, ""), (62, " \t"), (63, "One two"), (64, "one two"), (65, passage), (0, base[0]), (None, base[1]), (None, None)]
    rows += [(66, " ".join(passage.split()[:50])), (67, " ".join(passage.split()[:49])), (68, "x " * 5000)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(3), "doc_id long, text string").withColumn("kept", F.lit(1))


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(documents):
    rows = _texts(3)
    prints = [_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    want = [(r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group)]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, simhash.group_near_copies(documents).collect()), key=key) == sorted(want, key=key)
    assert simhash.group_near_copies(documents.limit(0)).count() == 0


def test_split_shards_find_the_same_groups(documents, monkeypatch):
    want = sorted(map(str, simhash.group_near_copies(documents).collect()))
    monkeypatch.setattr(simhash, "TREE_NODES", 2)
    assert sorted(map(str, simhash.group_near_copies(documents).collect())) == want


def test_repeated_passages(documents):
    rows = _texts(3)
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    windows = lambda w: [tuple(w[i : i + 50]) for i in range(len(w) - 49)]
    first: dict[tuple, int] = {}
    for doc_id, text in rows:
        for window in windows(split(text)) if doc_id is not None else ():
            first[window] = min(first.get(window, doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        words = split(text)
        gone = set()
        for i, window in enumerate(windows(words)):
            if doc_id is not None and first[window] < doc_id:
                gone |= set(range(i, i + 50))
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substrings.without_repeats(documents).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert any(w[2] for w in want) and substrings.without_repeats(documents.limit(0)).count() == 0


def test_signatures(spark):
    rows = [(1, "The red fox and the lazy dog"), (2, "the red  fox, and the lazy dog!"), (3, None), (4, ""), (5, "%%%"), (6, "&&"), (7, "le chat noir")]
    signed = spark.createDataFrame(rows, "i int, text string").select("i", spotsigs.signatures(F.col("text")).alias("s"))
    got = {r.i: r.s for r in signed.collect()}
    # Start, "the", "and", "the": the start has the same two words behind it as the first "the".
    assert got[1] == got[2] and len(got[1]) == 4
    assert got[3] == got[4] == [] and got[5] != got[6] and len(got[7]) == 2
    a, b = signed.where("i = 1").select(F.col("s").alias("a")), signed.select("i", F.col("s").alias("b"))
    near = {r.i: r[1] for r in b.join(a, F.lit(True)).select("i", spotsigs.likeness(F.col("a"), F.col("b"))).collect()}
    assert near[2] == 1 and near[7] == 0 and near[4] == 0


def test_every_word_changes_the_signatures(spark):
    rng = random.Random(7)
    numbers = [str(rng.randrange(10**6)) for _ in range(40)]
    texts = [numbers, numbers[:20] + ["the"] + numbers[20:], ["talo", "on", "vanha", "mutta", "katto", "uusi"]]
    rows = [(t, i, " ".join(words[:i] + ["other"] + words[i + 1 :])) for t, words in enumerate(texts) for i in range(len(words))]
    rows += [(t, -1, " ".join(words)) for t, words in enumerate(texts)]
    rows += [(t, -2, " ".join(words[:2])) for t, words in enumerate(texts)]
    signed = spark.createDataFrame(rows, "t int, i int, text string").select("t", "i", spotsigs.signatures(F.col("text")).alias("s")).collect()
    whole = {r.t: set(r.s) for r in signed if r.i == -1}
    assert all(set(r.s) != whole[r.t] for r in signed if r.i != -1)
    # One word touches few of them, so edited copies stay alike.
    assert all(len(set(r.s) & whole[0]) >= len(whole[0]) - 3 for r in signed if r.t == 0 and r.i >= 0)


@pytest.mark.parametrize("least", [0.8, 0.5])
def test_classes_of_near_copies(spark, least):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    prose = lambda n: [w for _ in range(n) for w in ("the", rng.choice(words), rng.choice(words))]
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, "%"), (None, "the one"), (903, "the one"), (None, None)]
    for base in range(6):
        text = prose(rng.randrange(5, 60))
        for copy in range(12):  # each copy changes the one before, so the ends of a chain differ much
            rows.append((base * 100 + copy, " ".join(text)))
            for _ in range(rng.randrange(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    signed = spark.createDataFrame(rows, "doc_id long, text string").withColumn("signatures", spotsigs.signatures(F.col("text")))
    sets = [(r.doc_id, frozenset(r.signatures)) for r in signed.collect()]
    near = lambda a, b: a == b or (len(a | b) > 0 and len(a & b) >= least * len(a | b) - 1e-9)
    group = {s: min(i for i, t in sets if t == s and i is not None) for _, s in sets}
    for _ in range(len(group)):
        group = {s: min(g for t, g in group.items() if near(s, t)) for s in group}
    got = spotsigs.with_classes(signed, least).select("doc_id", "class_id").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, group[s])) for i, s in sets)
    assert 6 < len(set(group.values())) < len(group)
    assert spotsigs.with_classes(signed.limit(0)).count() == 0
