"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adtrail.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(occurrences):
    counts = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= 7).items() if n >= 2}
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        usual = bool(near) and -near[0][0] >= 10 * n
        rows[word] = (near[0][1] if usual else None, n, len(near), -near[0][0] if usual else None)

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return sorted((w, f, root(w), n, k, m) for w, (f, n, k, m) in rows.items())


@pytest.mark.parametrize("frequent", [spelling.FREQUENT_GRAMS, 40])
def test_equals_comparison_of_all_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT_GRAMS", frequent)
    rng = random.Random(frequent)
    letters = "abé😀"
    words = ["aaaaaaa", "aaaaaaaa", "banana" * 2] + ["".join(rng.choices(letters, k=rng.randrange(6, 11))) for _ in range(60)]
    for word in list(words):
        for _ in range(4):
            i = rng.randrange(len(word) + 1)
            words.append(word[:i] + rng.choice(["", *letters]) + word[i + rng.randrange(2) :])
    occurrences = [w for w in words for _ in range(rng.choice([1, 2, 3, 25, 300]))] + [None, ""]
    frame = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int").repartition(4)
    got = sorted(map(tuple, spelling.group_variants(frame).collect()))
    assert got == brute_force(occurrences)
    assert any(row[1] and row[1] != row[2] for row in got)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([("short",)], "word string")).count() == 0


def test_common_beginnings_are_not_indexed(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT_GRAMS", 100)
    rng = random.Random(1)
    words = sorted({"inter" + "".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(300)})
    frequent = spelling.frequent_grams(spark.createDataFrame([(w,) for w in words], "word string"))
    indexed = [[gram for _, gram in spelling.indexed_grams(word, frequent)] for word in words]
    assert frequent["\x02inter"] == len(words)
    assert not any("\x02inter" in grams for grams in indexed)
    assert sum(map(len, indexed)) < 5 * len(words)
