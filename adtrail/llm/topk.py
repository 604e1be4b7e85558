"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors lie in blocks of neighbouring ids.  A block keeps the largest and the
smallest value of each dimension, which bound the score that a query can reach
in it.  Each query visits the blocks by falling bound, scores them through their
own vectors, and stops once the next bound is below its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.session import run_dir, table_path

TOP = 5
#: Vectors in a block, and vectors in a shard that one task searches.
BLOCK_VECTORS = 128
SHARD_VECTORS = 16_384
#: Queries scored together.
QUERY_ROWS = 512


def quantised(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) of each component as a double; null if a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def best_in_blocks(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its best (score, then smallest id) among ``vectors``, which are ordered by id."""
    count = len(queries)
    cuts = np.arange(0, len(ids), BLOCK_VECTORS)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    # A positive weight gains most from the largest value, a negative one from the smallest.
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = -(1 << 62)  # below any score
    scores = np.full((count, top), least)
    found = np.full((count, top), np.iinfo(np.int64).max)
    open_ = np.arange(count)
    for step in range(len(cuts)):
        nearest = order[open_, step]
        open_ = open_[bounds[open_, nearest] >= scores[open_, -1]]  # an equal score may have a smaller id
        if not len(open_):
            break
        nearest = order[open_, step]
        for block in np.unique(nearest):
            rows = open_[nearest == block]
            part = slice(cuts[block], cuts[block] + BLOCK_VECTORS)
            new = (queries[rows] @ vectors[part].T).astype(np.int64)
            own = query_ids[rows][:, None] == ids[part][None]
            all_scores = np.hstack((scores[rows], np.where(own, least, new)))
            all_ids = np.hstack((found[rows], np.where(own, np.iinfo(np.int64).max, ids[part][None])))
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :top]
            scores[rows] = np.take_along_axis(all_scores, best, 1)
            found[rows] = np.take_along_axis(all_ids, best, 1)
    at, rank = np.nonzero(found < np.iinfo(np.int64).max)
    return query_ids[at], found[at, rank], scores[at, rank]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    # Doubles hold these integers exactly and multiply fastest.
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1)


def _search(top: int):
    """Search partitions that hold, shard by shard, first its vectors by id and then all queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, vectors, ids = None, [], []
        for batch in batches:
            keys = batch["shard"].to_numpy()
            asks = batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                values, names = _matrix(part), part["vec_id"].to_numpy()
                if keys[a] != shard:
                    shard, vectors, ids = keys[a], [], []
                if not asks[a]:
                    vectors.append(values)
                    ids.append(names)
                    continue
                if not ids:
                    continue
                if len(ids) > 1:
                    vectors, ids = [np.concatenate(vectors)], [np.concatenate(ids)]
                for q in range(0, len(names), QUERY_ROWS):
                    found = best_in_blocks(values[q : q + QUERY_ROWS], names[q : q + QUERY_ROWS], vectors[0], ids[0], top)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    return search


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` best-scoring other rows for each query row, ties to the smaller id.

    Takes ``vec_id`` and ``vector`` (equally long arrays of integers, together
    below 2^53 in any product); rows with a null in either take no part.  Rows that
    repeat a vec_id count once (the smallest vector).  Every query meets every
    shard of vectors, in blocks: the search is exact.
    """
    spark = vectors.sparkSession
    path = run_dir(spark, "vectors")
    kept = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    kept.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("is_query", is_query).write.parquet(path)
    table = spark.read.parquet(path)
    count = table.count()
    shards = max(1, math.ceil(count / SHARD_VECTORS))
    # Ranges of ids of about equal size, whatever the ids are.
    edges = table.agg(F.percentile_approx("vec_id", [i / shards for i in range(1, shards)] or [0.5], 100 * shards)).first()[0] or []
    cuts = spark.sparkContext.broadcast(np.array(edges[: shards - 1], np.int64))

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts.value, ids.to_numpy(), side="right").astype(np.int32))

    stored = table.select(shard_of("vec_id").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector")
    asked = table.where("is_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "vec_id", "vector"
    )
    ordered = stored.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query", "vec_id")
    found = ordered.mapInArrow(_search(top), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top matches of every 50th embedding among all of them."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = rows.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
