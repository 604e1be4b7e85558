"""Hard negatives against a search of all rows, on random vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm import negatives


def brute_force(rows):
    """Anchor, positive, rank, negative and both scores, by scoring every row for every anchor."""
    result = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            result += [(anchor, positive, r + 1, i, -score, -s) for r, (s, i, _) in enumerate(fits[:5])]
    return sorted(result)


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 400)])
def test_equals_search_of_all_rows(spark, monkeypatch, seed, width):
    monkeypatch.setattr(negatives, "SHARD_VECTORS", 60)
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(negatives, "CLUSTERS", 5)
    rng = random.Random(seed)
    centres = [[rng.randrange(-width, width + 1) for _ in range(4)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [c + rng.randrange(-1, 2) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, 1, centres[0]) for i in range(300, 420)]  # one vector very often
    rows += [(430, 2, [0, 0, 0, 0]), (440, 2, [0, 0, 0, 0]), (450, 7, [1, 2, 3, 4])]
    odd = [(None, 1, [1, 1, 1, 1]), (460, None, [1, 1, 1, 1]), (470, 1, None), (480, 1, []), (10, *rows[10][1:])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, cell string")
    got = negatives.hard_negatives(frame.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_tables_without_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [3, 4])], "vec_id long, label int, vector array<long>")
    for rows in (frame, frame.where("false")):
        assert negatives.hard_negatives(rows, F.col("vec_id") == 0).count() == 0
