"""Removal of byte strings that occurred before, found by suffix arrays.

Strings of MIN_BYTES bytes are dealt into groups by an anchor, the least hash
among the short strings in them, so all copies of a string share a group.  A group
holds the regions around one anchor, each different region once.  Its suffix array
gives a Burrows-Wheeler transform; extending intervals backward on it, breadth
first, derives the common prefixes of neighbouring suffixes by increasing length,
and stops at MIN_BYTES.  Suffixes that no boundary parts by then repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.session import table_path
from adtrail.sources.scratch import Scratch

#: Bytes that must be equal in a row.
MIN_BYTES = 100
#: Bytes in the strings that anchors are chosen from.
ANCHOR_BYTES = 32
#: Bytes of regions whose suffixes are sorted together.
BLOCK_BYTES = 1 << 18
#: Anchors in more documents than this have their regions cut finer.
COMMON_ANCHOR = 5_000

_DOC = ["doc_id", "text_key"]
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _hashes(data: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes."""
    values, span = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while span < length and len(values):
        step = min(span, length - span)
        later = values[step:]
        values = values[: len(values) - step] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + (later ^ (later >> np.uint64(29)))
        span += step
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes the place of its anchor, and the anchor's hash."""
    size = min(ANCHOR_BYTES, length)
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _hashes(data, size)
    low = np.uint64((1 << 31) - 1)  # a text has fewer bytes than this
    least, span, wanted = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, length - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    places = (least & low).astype(np.int64)
    return places, hashes[places].view(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts and stops."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    return np.concatenate(([0], cuts)), np.concatenate((cuts, [len(values)]))


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, repeats = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
            for row, text in enumerate(batch["text"]):
                places, values = _anchors(text.as_buffer().to_pybytes(), length)
                if len(places):
                    found, counts = np.unique(values[_runs(places)[0]], return_counts=True)
                    rows.append(np.full(len(found), row))
                    anchors.append(found)
                    repeats.append(counts > 1)
            taken = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(taken), pa.array(np.concatenate(anchors)), pa.array(np.concatenate(repeats))],
                ["doc_id", "anchor", "again"],
            )

    return run


def _shared_regions(data: bytes, shared: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Anchor, start and stop of each region of a text whose anchor other places have too."""
    _, values = _anchors(data, length)
    if not len(values):
        return []
    starts, stops = _runs(values)
    chosen = np.isin(values[starts], shared)
    return list(zip(values[starts][chosen].tolist(), starts[chosen].tolist(), (stops[chosen] + length - 1).tolist()))


def _cut_regions(length: int):
    names = [*_DOC, "start", "key", "region", "common"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_key, text, shared, common in zip(*(batch[c] for c in (*_DOC, "text", "shared", "common"))):
                data = text.as_buffer().to_pybytes()
                found = _shared_regions(data, shared.values.to_numpy(), length)
                if not found:
                    continue
                keys, starts, stops = zip(*found)
                columns = [
                    [doc_id.as_py()] * len(found), [text_key.as_py()] * len(found), starts, keys,
                    [data[a:b] for a, b in zip(starts, stops)], np.isin(keys, common.values.to_numpy()),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def _cut_finer(length: int, band: int = 8):
    """Cut regions of common anchors by what their strings hold at a nearly fixed distance from it.

    All strings whose anchor lies in one band of ``band`` offsets have ``length - band + 1``
    bytes in common with it; these name the finer group.  Other regions stay whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, keys, regions = [], [], [], []
            for row, (start, key, region, common) in enumerate(
                zip(*(batch[c].to_pylist() for c in ("start", "key", "region", "common")))
            ):
                pieces = [(key, 0, len(region))]
                if common:
                    places, _ = _anchors(region, length)
                    offsets = places - np.arange(len(places))
                    values = _hashes(region, length - band + 1)[places - offsets // band * band].view(np.int64)
                    pieces = [(int(values[a]), a, b + length - 1) for a, b in zip(*(r.tolist() for r in _runs(values)))]
                for value, a, b in pieces:
                    rows.append(row)
                    starts.append(start + a)
                    keys.append(value)
                    regions.append(region[a:b])
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[k].take(taken) for k in _DOC), pa.array(starts, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(regions, pa.binary())],
                [*_DOC, "start", "key", "region"],
            )

    return run


def _sort(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` (all below ``limit``) in their order, and the sorted keys."""
    bits = len(keys).bit_length()
    if limit << bits > 1 << 64:
        order = np.argsort(keys)
        return order, keys[order]
    # Key and place fit one number, and numbers sort much faster than places.
    packed = np.sort((keys << np.uint64(bits)) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Places of ``data`` (bytes, taken as a ring) in the order of the ``length`` bytes or more that follow."""
    count, span = len(data), 5
    ring = np.resize(data, count + span - 1).astype(np.uint64)
    keys = np.zeros(count, np.uint64)
    for i in range(span):
        keys = (keys << np.uint64(8)) | ring[i : i + count]
    order, ordered = _sort(keys, 1 << 8 * span)
    while span < length:
        ranks = np.empty(count, np.uint64)
        ranks[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])), dtype=np.uint64)
        step = min(span, length - span)
        order, ordered = _sort(ranks * np.uint64(count) + np.roll(ranks, -step), count * count)
        span += step
    return order


def prefix_boundaries(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes in ``order`` share fewer than ``length`` bytes with the one before.

    Step by step the suffixes that share 0, 1, 2 ... bytes with the one before are
    found from those of the last step: a boundary between two suffixes parts the two
    that are one byte longer, which lie one backward step away.
    """
    count = len(data)
    rank = np.empty(count, np.int32)
    rank[order] = np.arange(count, dtype=np.int32)
    shorter = rank[(order + 1) % count]  # the suffix without its first byte
    longer = rank[order - 1]  # the backward step, to the suffix with one more byte
    firsts = data[order]
    boundary = np.concatenate(([True], firsts[1:] != firsts[:-1]))
    new = np.flatnonzero(boundary)
    # Most neighbours stay neighbours without their first byte; only the others need a comparison.
    apart = np.flatnonzero(np.concatenate(([False], np.diff(shorter) != 1)) & ~boundary)
    follows = np.concatenate(([False], np.diff(shorter) == 1))
    left, right = shorter[apart - 1], shorter[apart]
    marks = boundary.astype(np.int32)
    interval = np.empty_like(marks)
    for _ in range(1, length):
        np.cumsum(marks, out=interval)
        moved = longer[new]
        moved = moved[follows[moved] & ~boundary[moved]]
        parted = interval[left] != interval[right]
        new = np.concatenate((moved, apart[parted]))
        if not len(new):
            break
        boundary[new] = True
        marks[new] = 1
        if parted.any():
            apart, left, right = apart[~parted], left[~parted], right[~parted]
    return boundary


def _repeats(regions: list[bytes], places: list[tuple[int, int, int]], length: int) -> list[list[dict[str, int]]]:
    """For each region the spans of its text whose strings also occur at an earlier place of the block."""
    # No UTF-8 text holds the byte 255, so no string runs over the end of a region.
    data = np.frombuffer(b"\xff".join([*regions, b""]), np.uint8)
    sizes = np.array([len(r) for r in regions])
    heads = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    documents = {d: i for i, d in enumerate(sorted({p[:2] for p in places}))}
    # Places of all bytes in the order of documents and starts.
    base = np.array([(documents[p[:2]] << 32) + p[2] for p in places]) - heads
    earlier = np.repeat(base, sizes + 1) + np.arange(len(data))
    ends = np.zeros(len(data) + 1, np.int32)
    ends[heads] = 1
    ends[heads + sizes - length + 1] = -1
    begins = np.cumsum(ends[:-1]) > 0  # where a whole string fits into its region

    order = suffix_order(data, length)
    group = np.cumsum(prefix_boundaries(data, order, length))
    kept = begins[order]
    order, group = order[kept], group[kept]
    cuts = np.flatnonzero(np.concatenate(([True], np.diff(group) != 0)))
    first = np.minimum.reduceat(earlier[order], cuts)
    repeated = np.sort(order[earlier[order] > np.repeat(first, np.diff(np.append(cuts, len(order))))])
    spans: list[list[dict[str, int]]] = [[] for _ in regions]
    if len(repeated):
        breaks = np.flatnonzero(np.diff(repeated) != 1)
        for a, b in zip(repeated[np.concatenate(([0], breaks + 1))].tolist(), repeated[np.concatenate((breaks, [-1]))].tolist()):
            at = int(np.searchsorted(heads, a, side="right")) - 1
            start = places[at][2] - int(heads[at])
            spans[at].append({"start": start + a, "stop": start + b + length})
    return spans


def _match(length: int):
    """Find the repeats of whole groups, which come one after the other, block by block."""

    def found(block: list[tuple]) -> pa.RecordBatch:
        docs, keys, starts, _, regions = zip(*block)
        spans = _repeats(list(regions), list(zip(docs, keys, starts)), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(spans, _SPANS)],
            [*_DOC, "start", "spans"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in (*_DOC, "start", "key", "region"))):
                if size >= BLOCK_BYTES and row[3] != block[-1][3]:
                    yield found(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[4])
        if block:
            yield found(block)

    return run


def _keep(length: int):
    """Cut the removed bytes: whole shared regions, but for those that occur here first, and spans of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, runs, kept = [], [], [], []
            for text, text_key, shared, firsts in zip(*(batch[c] for c in ("text", "text_key", "shared", "firsts"))):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                stays = np.ones(len(data), bool)
                if shared.is_valid:
                    own = [f for f in firsts.as_py() or () if f["text_key"] == text_key.as_py()]
                    known = {f["start"] for f in own}
                    for _, start, stop in _shared_regions(data, shared.values.to_numpy(), length):
                        if start not in known:
                            stays[start:stop] = False
                    for span in (span for f in own for span in f["spans"]):
                        stays[span["start"] : span["stop"]] = False
                sizes.append(len(data))
                gone.append(len(data) - int(stays.sum()))
                runs.append(int(np.count_nonzero(np.diff(np.concatenate(([1], stays.view(np.int8)))) == -1)))
                kept.append(np.frombuffer(data, np.uint8)[stays].tobytes() if gone[-1] else data)
            given = batch.drop_columns(["text_key", "shared", "firsts"])
            yield pa.RecordBatch.from_arrays(
                [*given.columns, *(pa.array(c, pa.int64()) for c in (sizes, gone, runs)), pa.array(kept, pa.binary())],
                [*given.schema.names, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def without_repeated_bytes(documents: DataFrame, length: int = MIN_BYTES) -> DataFrame:
    """Documents with ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes left.

    A byte of the UTF-8 text goes if ``length`` bytes around it also start earlier:
    in a document with a smaller doc_id, or before in the same one.  All is judged on
    the texts as given.  A null text has no bytes.  Of different texts with one doc_id,
    that with the smaller hash counts as earlier; rows repeated whole count as one
    document.  Rows without a doc_id neither lose bytes nor cause a loss.  Other columns
    stay as they are, but for those named like new ones.
    """
    scratch = Scratch(documents.sparkSession, "byte_repeats")
    documents = documents.drop("n_bytes", "n_removed", "n_spans", "kept", "shared", "common", "firsts", "text_key")
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    source = keyed.select(F.col("doc_id").cast("long"), "text_key", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    anchors = scratch.keep(source.mapInArrow(_find_anchors(length), "doc_id long, anchor long, again boolean"), "anchors")
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("documents"), F.bool_or("again").alias("again"))
    shared = counts.where("documents > 1 OR again").select("anchor", (F.col("documents") > COMMON_ANCHOR).alias("large"))
    lists = F.collect_list("anchor").alias("shared"), F.collect_list(F.when(F.col("large"), F.col("anchor"))).alias("common")
    chosen = scratch.keep(anchors.join(shared, "anchor").groupBy("doc_id").agg(*lists), "shared")
    scratch.drop("anchors")

    place = "doc_id long, text_key long, start long"
    cut = source.join(chosen, "doc_id").mapInArrow(_cut_regions(length), f"{place}, key long, region binary, common boolean")
    # A region that many documents share is compared once, at its first place.
    once = cut.groupBy("key", "region").agg(F.min(F.struct(*_DOC, "start")).alias("first"), F.bool_or("common").alias("common"))
    grouped = (
        once.select("first.*", "key", "region", "common")
        .mapInArrow(_cut_finer(length), f"{place}, key long, region binary")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    firsts = scratch.keep(grouped.mapInArrow(_match(length), f"{place}, spans array<struct<start long, stop long>>"), "firsts")
    firsts = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "start", "spans")).alias("firsts"))
    removed = chosen.drop("common").join(firsts, "doc_id", "left")
    joined = keyed.join(removed, "doc_id", "left").select(*documents.columns, "text_key", "shared", "firsts")
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return joined.mapInArrow(_keep(length), f"{given}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that occurred before."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return without_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
