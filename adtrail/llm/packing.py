"""Packing of tokenised documents into training sequences of fixed length.

Best-fit decreasing packs each partition on its own.  Dual feasible functions
then give a lower bound on the sequences any packing needs.  While there are several
partitions, one is certified if it meets the bound by volume alone, which no
exchange could lower; the last one, if it meets the best bound.  Partitions with a gap
release the documents of their unfilled sequences, exchange them in larger
partitions, and pack again, until all are certified or an exchange saves nothing.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import bpe
from adtrail.session import run_dir, table_path
from adtrail.sources.scratch import Scratch

#: Tokens in a sequence.
SEQUENCE_TOKENS = 1024
#: The id that ends each document.
END_ID = 2
#: Pieces packed together in one task at first, about.
GROUP_PIECES = 50_000
#: Rounds of packing at most.  Partitions double from one to the next, so this bounds a task's memory too.
ROUNDS = 5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = PIECES + ", sequence_id long, offset long, filled long, certified boolean"


class _LibraryEncoder(bpe.Encoder):
    """Encodes new pieces with the tokenizers library."""

    known_bytes = 440 << 20  # the only table of its worker

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.known = {}

    def encode_new(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]


def token_pieces(documents: DataFrame, vocabulary, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenise whole documents, end each with END_ID, and cut those above ``capacity``.

    With ``with_ids`` each piece comes with its ``ids``.

    The first piece takes the remainder, so all others are full.  A null text
    counts as empty: one piece that holds END_ID alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _LibraryEncoder(vocabulary.value), array("I", [END_ID]).tobytes()
        for batch in batches:
            rows, tokens = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                count = len(ids) // 4
                first = count % capacity or capacity
                for piece, stop in enumerate(range(first, count + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                if with_ids:
                    tokens.append(ids)
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays, names = [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                # The pieces of a document follow each other, as its ids do.
                ends = pa.array(np.cumsum([0, *columns[3]]), pa.int32())
                arrays.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(tokens), "<i4"))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names)

    schema = PIECES + ", ids array<int>" if with_ids else PIECES
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length; longest first, each into the fullest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room r
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, count = capacity, count, count + 1
        bins[at], offsets[at] = target, capacity - room
        if room > length:
            by_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins, offsets


@cache
def _dual_feasible(capacity: int) -> list[tuple[np.ndarray, int]]:
    """Values of dual feasible functions for the lengths 0 to capacity, and what one bin can hold of each."""
    x = np.arange(capacity + 1, dtype=np.int64)
    out = [(x, capacity)]
    for least in range(1, capacity // 2 + 1):  # lengths under `least` count nothing, their counterparts a whole bin
        out.append((np.where(x < least, 0, np.where(x > capacity - least, capacity, x)), capacity))
    for k in range(1, 33):  # rounded to multiples of 1 / k
        scaled = (k + 1) * x
        out.append((np.where(scaled % capacity == 0, x * k, scaled // capacity * capacity), capacity * k))
    return out


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing of these lengths takes."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    return max(-(-int(counts @ values) // whole) for values, whole in _dual_feasible(capacity))


def _pack_groups(pieces: DataFrame, groups: int, exchange: int, capacity: int) -> DataFrame:
    def done(lengths: np.ndarray, used: int) -> bool:
        # Beside others, a partition may need more only for want of their short documents.
        least = bins_needed(lengths, capacity) if groups == 1 else -(-int(lengths.sum()) // capacity)
        return used == least

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        group = int(frame["group"].iloc[0])
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths).astype(np.int64)
        return frame.drop(columns="group").assign(
            sequence_id=(((exchange << 32) + group) * (1 << 20) + bins) * 2,
            offset=offsets,
            filled=filled[bins],
            certified=done(lengths, len(filled)),
        )

    # Rows are numbered as read from their files, so repeated documents spread like any others.
    numbered = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(exchange)), groups))
    return numbered.groupBy("group").applyInPandas(pack, _PLACED)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as found.

    Takes the columns of PIECES with lengths from 1 to ``capacity`` and adds
    ``sequence_id`` (unique, otherwise meaningless) and ``offset``, gapless from
    0 in each sequence.  Repeated rows are placed as rows of their own.
    """
    spark = pieces.sparkSession
    base = run_dir(spark, "packing")
    columns = pieces.columns
    pieces.write.parquet(f"{base}/pieces")
    pieces = spark.read.parquet(f"{base}/pieces")
    done = [
        pieces.where(F.col("length") == capacity).select(
            *columns, (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
        )
    ]
    loose, used = pieces.where(F.col("length") < capacity), None
    count = loose.count()
    for exchange in range(ROUNDS):
        groups = max(1, math.ceil(count / (group_pieces << exchange)))
        path = f"{base}/exchange-{exchange}"
        _pack_groups(loose.select(*columns), groups, exchange, capacity).write.parquet(path)
        placed = spark.read.parquet(path)
        settled = F.col("certified") | (F.col("filled") == capacity)
        first = F.col("offset") == 0
        sequences, left, open_sequences = placed.agg(
            F.count_if(first), F.count_if(~settled), F.count_if(~settled & first)
        ).first()
        if used is not None and sequences >= used:
            break  # the last placing was as good
        if used is not None:
            done.pop()
        done += [placed.where(settled), placed.where(~settled)]
        loose, count, used = placed.where(~settled), left, open_sequences
        if not left:
            break
    return _union([frame.select(*columns, "sequence_id", "offset") for frame in done])


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def pack_texts(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenise and pack documents (``doc_id``, ``text``): one row per piece with its place.

    Other columns are ignored; an empty table gives an empty result.
    """
    return pack(token_pieces(documents, bpe.read_vocabulary(documents.sparkSession, vocabulary_path)))


def training_sequences(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenise and pack documents, and return each piece with its place and its token ``ids``.

    The ids stay in a table of their own while places are sought.
    """
    spark = documents.sparkSession
    vocabulary = bpe.read_vocabulary(spark, vocabulary_path)
    pieces = Scratch(spark, "tokens").keep(token_pieces(documents, vocabulary, with_ids=True), "pieces")
    keys = [c for c in pieces.columns if c != "ids"]
    # Pieces equal in all of these hold equal ids; a null doc_id is a value like others here.
    key = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys]).alias("key")
    ids = pieces.select(key, "ids").dropDuplicates(["key"])
    return pack(pieces.select(*keys)).withColumn("key", key).join(ids, "key").drop("key")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of SEQUENCE_TOKENS tokens."""
    return pack_texts(spark.read.parquet(table_path(data_dir, "documents")))
