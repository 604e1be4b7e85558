"""Removal of passages that an earlier document already has.

Every window of WINDOW_WORDS consecutive words has an anchor, the least hash
among its short word runs, so documents that share a window share its anchor.
Anchors met in several documents select the regions worth comparing, and window
hashes name the earliest document that may hold a window.  That document's
regions form a suffix automaton; the regions of later documents stream through
it, and the matching statistics give the passages to remove, compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.automaton import SuffixAutomaton
from adtrail.session import run_dir, table_path

#: Words that must be equal in a row.
WINDOW_WORDS = 50
#: Words in the runs that anchors are chosen from.
ANCHOR_WORDS = 10

_BASE = 0x9E3779B97F4A7C15
_REGION = pa.list_(pa.struct([("start", pa.int32()), ("text", pa.string())]))
_KEY = ["doc_id", "text_key"]


def _run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words."""
    from xxhash import xxh64_intdigest

    if len(words) < length:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    # Polynomial hash modulo 2^64: differences of prefix sums, brought to the same power.
    powers = np.full(len(words), _BASE, np.uint64).cumprod(dtype=np.uint64)
    inverse = np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64).cumprod(dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), (values * powers).cumsum(dtype=np.uint64)))
    mixed = (sums[length:] - sums[:-length]) * inverse[: len(words) - length + 1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _anchors(words: list[bytes], window: int) -> np.ndarray:
    """The anchor of every window."""
    least, span = _run_hashes(words, min(ANCHOR_WORDS, window)), 1
    wanted = window - min(ANCHOR_WORDS, window) + 1
    while span < wanted and len(least):
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least.view(np.int64)


def _runs(positions: np.ndarray, breaks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """First and last of each run of consecutive positions; ``breaks`` may split further."""
    if not len(positions):
        return []
    cut = np.diff(positions) != 1
    cuts = np.flatnonzero(cut if breaks is None else cut | breaks) + 1
    return list(zip(positions[np.concatenate(([0], cuts))].tolist(), positions[np.concatenate((cuts - 1, [-1]))].tolist()))


def _emit(names: list[str], kinds: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _find_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_anchors((t.as_py() or "").encode().split(), window)) for t in batch["text"]]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            values = np.concatenate([np.empty(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays(
                [*(batch[k].take(pa.array(rows)) for k in _KEY), pa.array(values)], [*_KEY, "anchor"]
            )

    return run


def _cut_regions(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text, shared in zip(*(batch[c] for c in (*_KEY, "text", "shared"))):
                words = text.as_py().encode().split()
                chosen = np.flatnonzero(np.isin(_anchors(words, window), shared.values.to_numpy()))
                regions = [(a, b" ".join(words[a : b + window]).decode()) for a, b in _runs(chosen)]
                rows.append((doc_id.as_py(), key.as_py(), [{"start": a, "text": t} for a, t in regions]))
            yield _emit([*_KEY, "regions"], [pa.int64(), pa.int64(), _REGION], rows)

    return run


def _hash_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
            for row, regions in enumerate(batch["regions"].to_pylist()):
                for region in regions:
                    found = _run_hashes(region["text"].encode().split(), window).view(np.int64)
                    rows += [row] * len(found)
                    places.append(np.arange(region["start"], region["start"] + len(found), dtype=np.int32))
                    hashes.append(found)
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[k].take(taken) for k in _KEY), pa.array(np.concatenate(places)), pa.array(np.concatenate(hashes))],
                [*_KEY, "place", "hash"],
            )

    return run


def _cut_passages(window: int):
    """Runs of windows that one earlier document may hold, with their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, regions, hits in zip(*(batch[c] for c in (*_KEY, "regions", "hits"))):
                places = hits.values.field("place").to_numpy()
                owners = hits.values.field("owner").to_numpy()
                order = np.argsort(places)
                places, owners = places[order], owners[order]
                for region in regions.as_py():
                    words = region["text"].encode().split()
                    a, b = np.searchsorted(places, [region["start"], region["start"] + len(words) - window + 1])
                    for first, last in _runs(places[a:b], np.diff(owners[a:b]) != 0):
                        at = first - region["start"]
                        text = b" ".join(words[at : last - region["start"] + window]).decode()
                        owner = int(owners[a + np.searchsorted(places[a:b], first)])
                        rows.append((doc_id.as_py(), key.as_py(), owner, first, text))
            yield _emit([*_KEY, "owner", "start", "text"], [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()], rows)

    return run


def _match(window: int):
    """Stream passages through the automaton of their owner, whose regions come first."""
    spans_kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, words, automaton = None, [], None
        for batch in batches:
            rows = []
            for name, asks, text in zip(*(batch[c].to_pylist() for c in ("owner", "asks", "text"))):
                if name != owner:
                    owner, words, automaton = name, [], None
                if not asks:
                    words += [*text.encode().split(), None]  # no passage runs over the end of a region
                    continue
                automaton = automaton or SuffixAutomaton.of(words)
                matched = np.fromiter(automaton.matches(text.encode().split()), np.int64)
                ends = np.flatnonzero(matched >= window)
                spans = [{"start": a - window + 1, "stop": b + 1} for a, b in _runs(ends)]
                rows.append((owner, text, spans))
            yield _emit(["owner", "text", "spans"], [pa.int64(), pa.string(), spans_kind], rows)

    return run


def repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word spans of documents that a document with a smaller doc_id has too.

    Takes ``doc_id``, ``text_key`` (a hash of the text, so that rows repeating a
    doc_id stay apart) and ``text``.  Returns the first two and ``removed``, an array
    of struct(start, stop) in words, which may overlap.
    """
    spark = documents.sparkSession
    base = run_dir(spark, "passages")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    key = "doc_id long, text_key long"
    anchors = written(documents.mapInArrow(_find_anchors(window), f"{key}, anchor long"), "anchors")
    several = F.min("doc_id") < F.max("doc_id")
    shared = anchors.groupBy("anchor").agg(several.alias("several")).where("several").select("anchor")
    chosen = anchors.join(shared, "anchor").groupBy(_KEY).agg(F.collect_list("anchor").alias("shared"))
    regions = written(
        documents.join(chosen, _KEY).mapInArrow(
            _cut_regions(window), f"{key}, regions array<struct<start int, text string>>"
        ),
        "regions",
    )
    windows = written(regions.mapInArrow(_hash_windows(window), f"{key}, place int, hash long"), "windows")
    owners = windows.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
    hits = windows.join(owners.where("owner < latest").drop("latest"), "hash").where("owner < doc_id")
    hits = hits.groupBy(_KEY).agg(F.collect_list(F.struct("place", "owner")).alias("hits"))
    passages = written(
        regions.join(hits, _KEY).mapInArrow(_cut_passages(window), f"{key}, owner long, start int, text string"), "found"
    )
    # However many documents share a passage, its text meets the automaton once.
    asked = passages.select("owner", F.lit(True).alias("asks"), "text").distinct()
    held = regions.join(passages.select(F.col("owner").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("owner"), F.lit(False).alias("asks"), F.explode("regions.text").alias("text")
    )
    matched = (
        held.unionByName(asked)
        .repartition("owner")
        .sortWithinPartitions("owner", "asks")
        .mapInArrow(_match(window), "owner long, text string, spans array<struct<start int, stop int>>")
    )
    # The texts are equal if their hashes are: both come from the same rows.
    same = F.xxhash64("text").alias("same")
    found = passages.select(*_KEY, "owner", "start", same).join(matched.select("owner", same, "spans"), ["owner", "same"])
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["stop"] + F.col("start")).alias("stop")))
    return found.groupBy(_KEY).agg(F.flatten(F.collect_list(moved)).alias("removed"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, gone, kept = [], [], []
        for text, removed in zip(batch["text"], batch["removed"].to_pylist()):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if removed:
                stays = np.ones(len(words), bool)
                for span in removed:
                    stays[span["start"] : span["stop"]] = False
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            gone.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        given = batch.drop_columns(["removed"])
        yield pa.RecordBatch.from_arrays(
            [*given.columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
            [*given.schema.names, "n_words", "n_removed", "kept"],
        )


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents with ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if ``window`` consecutive words around it also occur in a document
    with a smaller doc_id; all are judged on the texts as given.  A null text has
    no words.  Rows without a doc_id neither lose words nor cause a loss.  Other
    columns stay as they are, but for those named like new ones.
    """
    documents = documents.drop("n_words", "n_removed", "kept", "removed", "text_key")
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    source = keyed.select(F.col("doc_id").cast("long"), "text_key", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    removed = repeated_passages(source, window)
    joined = keyed.join(removed, _KEY, "left").select(*documents.columns, "removed")
    fields = [f for f in joined.schema.fields if f.name != "removed"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return joined.mapInArrow(_keep, f"{schema}, n_words long, n_removed long, kept string")


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the removed words and the white space behind them."""
    kept = []
    for text, spans in zip(texts.to_pylist(), removed.to_pylist()):
        if spans:
            data = text.encode()
            starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)] + [len(data)]
            stays = np.ones(len(data), bool)
            for span in spans:
                stays[starts[span["start"]] : starts[span["stop"]]] = False
            text = np.frombuffer(data, np.uint8)[stays].tobytes().decode()
        kept.append(text)
    return pa.array(kept, pa.string())


def cut_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents whose ``text`` lacks the words that :func:`without_repeats` removes; the rest keeps its white space."""
    documents = documents.drop("removed", "text_key")
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    source = keyed.select(F.col("doc_id").cast("long"), "text_key", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    joined = keyed.join(repeated_passages(source, window), _KEY, "left")
    return joined.withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(_cut("text", "removed"))).select(
        documents.columns
    )


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
