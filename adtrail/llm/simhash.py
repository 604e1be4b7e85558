"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Distinct fingerprints are dealt into shards so that any two within the radius
share at least one: with the bits cut into ``radius + 2`` blocks, they agree on
two whole blocks.  Each shard is a BK-tree, whose children hang on edges named
by their Hamming distance to the parent; a search follows only edges within the
radius of the distance just measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.components import connected_components
from adtrail.session import run_dir, table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints in one tree, about.  A larger shard becomes several, searched pair by pair.
TREE_NODES = 8_000
#: Shingles whose bits are counted at once.
_STRIDE = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, A-Z lower-cased; zero for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # splits at ASCII white space, like the lower-casing
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _STRIDE):
        part = hashes[at : at + _STRIDE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long; null text counts as empty."""

    @F.arrow_udf(T.LongType())
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashed(F.coalesce(text, F.lit("")))


def shard_keys(print_: Column, radius: int) -> Column:
    """Names of the shards of a fingerprint: each pair of its ``radius + 2`` bit blocks."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [(x | y) - (1 << 64 if (x | y) >> 63 else 0) for x, y in combinations(masks, 2)]
    return F.array(
        *[F.struct(F.lit(i).alias("blocks"), print_.bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)]
    )


def tree_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Positions of linked fingerprints, enough of them to connect all that are within ``radius`` of each other."""
    group = list(range(len(prints)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    children: list[dict[int, int]] = [{} for _ in prints]
    for new in range(1, len(prints)):
        value, stack = prints[new], [0]
        while stack:
            node = stack.pop()
            distance = (value ^ prints[node]).bit_count()
            if distance <= radius and (a := find(node)) != (b := find(new)):
                group[b] = a
                yield node, new
            for edge, child in children[node].items():
                if -radius <= edge - distance <= radius:
                    stack.append(child)
        node = 0
        while (child := children[node].get(edge := (value ^ prints[node]).bit_count())) is not None:
            node = child
        children[node][edge] = new


def _search_shards(radius: int):
    """Links of a partition that is sorted by shard, one shard in memory at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(rows[:, 0])) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(rows)]))
            full = ends - starts > 1
            out = [
                (int(rows[a + i, 2]), int(rows[a + j, 2]))
                for a, b in zip(starts[full].tolist(), ends[full].tolist())
                for i, j in tree_links(rows[a:b, 1].view(np.uint64).tolist(), radius)
            ]
            a, b = zip(*out) if out else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "print", "first_id")])
            rows = np.ascontiguousarray(np.concatenate((held, rows)))
            last = np.flatnonzero(rows[:, 0] != rows[-1, 0]) if len(rows) else []
            whole = int(last[-1]) + 1 if len(last) else 0
            held = rows[whole:]
            if whole:
                yield links(rows[:whole])
        if len(held):
            yield links(held)

    return search


def near_groups(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Components of fingerprints linked at ``radius`` or fewer differing bits.

    Takes ``print`` and ``first_id`` (one row per distinct fingerprint) and
    returns ``node`` (a first_id) and ``component`` for those with a link.
    """
    shards = prints.select("print", "first_id", F.explode(shard_keys(F.col("print"), radius)).alias("key"))
    large = shards.groupBy("key").count().where(F.col("count") > TREE_NODES)
    parts = F.coalesce(F.ceil(F.col("count") / TREE_NODES), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    split = (
        shards.join(large, "key", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        # Two keys with one hash share a tree, which costs time but loses no link.
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "print", "first_id")
    )
    ordered = split.repartition("shard").sortWithinPartitions("shard")
    return connected_components(ordered.mapInArrow(_search_shards(radius), "a long, b long"))


def group_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and near-copy group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id reachable over links of at most ``radius`` differing bits.
    Texts without words have fingerprint zero and link like others.  Repeated
    rows repeat in the result; a null doc_id keeps its row and leads no group
    unless all of the group's ids are null.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "simhash")
    documents.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle_words).alias("print")).write.parquet(path)
    printed = spark.read.parquet(path)
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = near_groups(distinct.where("first_id IS NOT NULL"), radius)
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups over the whole ``documents`` table."""
    return group_near_copies(spark.read.parquet(table_path(data_dir, "documents")))
