"""Hard negatives for contrastive training, by shared lists of anchor clusters.

Anchors are clustered by direction.  In each shard of the candidates one list serves
a whole cluster: the candidates by falling upper bound of their inner product with
any member, which follows from their length and their angle to the cluster's centre.
Every member walks that list and stops where the bound proves that no later
candidate can enter its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.session import run_dir

#: Clusters of anchors, and the anchors (those of least id hash) that they are fitted on.
CLUSTERS = 32
SAMPLE_ANCHORS = 4096
#: Candidates that one list holds, and those scored at a time.
SHARD_VECTORS = 16_384
BLOCK_VECTORS = 256
#: Members that walk a list together.
MEMBERS = 512
#: Angles are trusted to this many radians.
SLACK = 1e-6

_NONE = np.iinfo(np.int64).max


class Clusters(NamedTuple):
    """Cluster centres (unit vectors) and, for the rows nearest to each, what bounds their scores."""

    centres: np.ndarray
    member_angle: np.ndarray
    angle: np.ndarray
    norm: np.ndarray
    pieces: np.ndarray


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    # Doubles hold these integers exactly and multiply fastest.
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), dimensions)


def _angles(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the vectors and their angles to each centre; a zero vector is at angle 0."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors @ centres.T) / np.where(norms == 0, 1, norms)[:, None]
    return norms, np.where(norms[:, None] == 0, 0, np.arccos(np.clip(cosines, -1, 1)))


def fit_centres(vectors: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Directions of up to ``clusters`` groups of ``vectors`` (spherical k-means)."""
    norms = np.linalg.norm(vectors, axis=1)
    units = np.unique(vectors[norms > 0] / norms[norms > 0, None], axis=0)
    if not len(units):
        return np.eye(1, vectors.shape[1])
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(steps):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def walk(
    members: np.ndarray, norms: np.ndarray, ids: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray,
    vectors: np.ndarray, vector_ids: np.ndarray, vector_labels: np.ndarray, bounds: np.ndarray, same_label: bool, top: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Best scores and ids for each member among the candidates, which come by falling ``bounds``.

    Scores lie between ``low`` and ``high``; labels are all equal to the member's or
    all different.  ``bounds`` hold for a member of length 1.
    """
    scores = np.full((len(members), top), -np.inf)
    found = np.full((len(members), top), _NONE)
    open_ = np.arange(len(members))
    for at in range(0, len(bounds), BLOCK_VECTORS):
        needed = np.maximum(low[open_], scores[open_, -1])  # an equal score may have a smaller id
        open_ = open_[norms[open_] * bounds[at] >= needed]
        if not len(open_):
            break
        part = slice(at, at + BLOCK_VECTORS)
        new = members[open_] @ vectors[part].T
        fits = (vector_labels[part] == labels[open_, None]) == same_label
        fits &= (vector_ids[part] != ids[open_, None]) & (new >= low[open_, None]) & (new <= high[open_, None])
        fits &= new >= scores[open_, -1:]
        some = fits.any(axis=1)
        rows, new, fits = open_[some], new[some], fits[some]
        all_scores = np.hstack((scores[rows], np.where(fits, new, -np.inf)))
        all_ids = np.hstack((found[rows], np.where(fits, vector_ids[part], _NONE)))
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :top]
        scores[rows] = np.take_along_axis(all_scores, best, 1)
        found[rows] = np.take_along_axis(all_ids, best, 1)
    return scores, found


_ROW = "cell int, piece int, cluster int, slot int, vec_id long, label long, vector array<long>, low double, high double"
_FOUND = "anchor_id long, slot int, vec_id long, score long"


def _assign(clusters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = _angles(_matrix(batch["vector"], clusters.shape[1]), clusters)
            cells = np.argmin(angles, axis=1) if len(angles) else np.empty(0, np.int64)
            angle = angles[np.arange(len(cells)), cells]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.astype(np.int32)), pa.array(angle), pa.array(norms)],
                [*batch.schema.names, "cell", "angle", "norm"],
            )

    return run


def _send(clusters: Clusters, once: bool):
    """Copy each member to the shards that may hold a score it needs, or only to one near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms, angles = _angles(_matrix(batch["vector"], clusters.centres.shape[1]), clusters.centres)
            cosines = np.cos(np.maximum(angles - clusters.angle - SLACK, 0))
            # The shortest candidates bound a score below zero; zero is a safe bound for it.
            bounds = norms[:, None] * np.maximum(clusters.norm * cosines, 0)
            near = bounds >= batch["low"].to_numpy()[:, None]
            if once:
                near = np.arange(angles.shape[1]) == batch["cluster"].to_numpy()[:, None]
            rows, cells = np.nonzero(near & (clusters.pieces > 0))
            copies = np.ones(len(cells), np.int64) if once else clusters.pieces[cells]
            rows, cells = np.repeat(rows, copies), np.repeat(cells, copies)
            pieces = np.arange(len(cells)) - np.repeat(np.cumsum(copies) - copies, copies)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.astype(np.int32)), pa.array(pieces.astype(np.int32)), *taken.columns],
                ["cell", "piece", *taken.schema.names],
            )

    return run


def _search(clusters: Clusters, same_label: bool, top: int):
    """Search partitions that hold, shard by shard, its candidates and then the members of each cluster."""
    dimensions = clusters.centres.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, candidates = None, [], None
        cluster, ordered = None, None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("cell", "piece", "cluster")])
            cuts = np.flatnonzero((np.diff(keys, axis=1) != 0).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                part, key = batch.slice(a, b - a), keys[:, a]
                vectors = _matrix(part["vector"], dimensions)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                if (key[0], key[1]) != shard:
                    shard, parts, candidates, cluster = (key[0], key[1]), [], None, None
                if key[2] < 0:
                    parts.append((vectors, ids, labels))
                    continue
                if not parts:
                    continue
                if candidates is None:
                    candidates = [np.concatenate(c) for c in zip(*parts)]
                if key[2] != cluster:
                    cluster = key[2]
                    norms, angles = _angles(candidates[0], clusters.centres[[cluster]])
                    bounds = norms * np.cos(np.maximum(angles[:, 0] - clusters.member_angle[cluster] - SLACK, 0))
                    order = np.lexsort((candidates[1], -bounds))
                    ordered = [c[order] for c in (*candidates, bounds)]
                norms = np.linalg.norm(vectors, axis=1)
                low, high = part["low"].to_numpy(), part["high"].to_numpy()
                for at in range(0, len(ids), MEMBERS):
                    some = slice(at, at + MEMBERS)
                    scores, found = walk(
                        vectors[some], norms[some], ids[some], labels[some], low[some], high[some], *ordered, same_label, top
                    )
                    rows, places = np.nonzero(found < _NONE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some][rows]), part["slot"].slice(at, MEMBERS).take(pa.array(rows)),
                         pa.array(found[rows, places]), pa.array(scores[rows, places].astype(np.int64))],
                        ["anchor_id", "slot", "vec_id", "score"],
                    )

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor row and each of its best positives, the best rows of another label below it.

    Takes ``vec_id``, ``label`` and ``vector`` (arrays of integers, their products
    below 2^53); scores are inner products, ties go to the smaller id.  An anchor's
    positives are the ``positives`` best other rows of its label.  The negatives of a
    positive score at most as much as it, and at least ``least_percent`` percent of that.  Rows with a null
    in any of the three, and vectors shorter than the longest, take no part; rows that
    repeat a vec_id count once.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.  The search is exact.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "negatives")
    kept = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector"
    )
    single = kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.*")
    single.withColumn("is_anchor", is_anchor).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows")
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.where(F.size("vector") == dimensions)

    sample = rows.where("is_anchor").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ANCHORS).select("vector").toArrow()["vector"]
    centres = fit_centres(_matrix(sample.combine_chunks(), dimensions), CLUSTERS)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    rows.mapInArrow(_assign(centres), f"{kinds}, cell int, angle double, norm double").write.parquet(f"{base}/cells")
    rows = spark.read.parquet(f"{base}/cells")
    clusters = Clusters(centres, *np.zeros((3, len(centres))), np.zeros(len(centres), np.int64))
    # One row for each cluster.
    for cell, members, angle, norm, count in (
        rows.groupBy("cell")
        .agg(F.max(F.when(F.col("is_anchor"), F.col("angle"))), F.max("angle"), F.max("norm"), F.count("*"))
        .collect()
    ):
        clusters.member_angle[cell], clusters.angle[cell], clusters.norm[cell] = members or 0, angle, norm
        clusters.pieces[cell] = math.ceil(count / SHARD_VECTORS)

    pieces = F.array(*[F.lit(int(p)) for p in clusters.pieces])
    stored = rows.select(
        "cell", F.pmod(F.xxhash64("vec_id"), F.get(pieces, F.col("cell"))).cast("int").alias("piece"), F.lit(-1).alias("cluster"),
        F.lit(0).alias("slot"), "vec_id", "label", "vector", F.lit(0.0).alias("low"), F.lit(0.0).alias("high"),
    )

    def search(members: DataFrame, same_label: bool, top: int, once: bool = False) -> DataFrame:
        sent = members.mapInArrow(_send(clusters, once), _ROW)
        shards = max(1, int(clusters.pieces.sum()))
        ordered = stored.unionByName(sent).repartition(shards, "cell", "piece").sortWithinPartitions("cell", "piece", "cluster")
        found = ordered.mapInArrow(_search(clusters, same_label, top), _FOUND)
        place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("place", place).where(F.col("place") <= top)

    anchors = rows.where("is_anchor").select(
        F.col("cell").alias("cluster"), F.lit(0).alias("slot"), "vec_id", "label", "vector",
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
    )
    # One shard gives a score that the positives reach at least, which rules out most of the others.
    reached = search(anchors, True, positives, once=True).where(F.col("place") == positives)
    reached = reached.select(F.col("anchor_id").alias("vec_id"), F.col("score").cast("double").alias("low"))
    started = anchors.drop("low").join(reached, "vec_id", "left").fillna(float("-inf"), ["low"]).select(anchors.columns)
    search(started, True, positives).write.parquet(f"{base}/positives")
    chosen = spark.read.parquet(f"{base}/positives").select(
        F.col("anchor_id").alias("vec_id"), F.col("place").alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    asked = (
        anchors.drop("slot", "low", "high")
        .join(chosen, "vec_id")
        .withColumn("low", F.ceil(F.col("positive_score") * least_percent / 100).cast("double"))
        .withColumn("high", F.col("positive_score").cast("double"))
        .where("low <= high")
    )
    found = search(asked.select(anchors.columns), False, negatives)
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score", "place": "rank"}).join(
        chosen.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "slot"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
