"""Byte-level BPE encoding and decoding of text columns.

A text is cut into words by the tokenizer's split pattern and each word's bytes
are merged.  The merge order comes from a segment tree over the ranks of
adjacent pairs: its root names the leftmost pair of lowest rank, and a merge
changes three leaves, so a word of n bytes takes O(n log n) however long it is.
Results equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.session import table_path

#: Bytes of pieces, and of words, that a Python worker remembers before it starts afresh.
#: They bound its memory, never its results.
KNOWN_BYTES = 64 << 20
#: What an entry takes besides its text and ids, and for each character of them, about.
_ENTRY_BYTES, _CHARACTER_BYTES = 220, 3

#: No pair left to merge.
_NONE = 1 << 62
_POSITION = (1 << 31) - 1


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the code points from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _characters(test) -> str:
    """A character class body of all code points that pass ``test``."""
    out, start = [], None
    for code in range(sys.maxunicode + 2):
        inside = code <= sys.maxunicode and not 0xD800 <= code < 0xE000 and test(chr(code))
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(out)


#: Unicode white space, which the split pattern calls \s.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def word_pattern() -> re.Pattern:
    """The split pattern of byte-level BPE for the standard ``re`` module, which lacks \\p classes."""
    letter = _characters(lambda c: unicodedata.category(c)[0] == "L")
    number = _characters(lambda c: unicodedata.category(c)[0] == "N")
    space = re.escape(WHITE_SPACE)
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


_SPACE_PAIRS = [" " + c for c in WHITE_SPACE]
_BEFORE_WORD = re.compile(f" (?=[^{re.escape(WHITE_SPACE)}])")


def pieces(text: str) -> Iterable[str]:
    """Cut a text before each space that a visible character follows.

    The split pattern always starts a word there, so the pieces can be encoded
    one by one.  All but the first lack their leading space.
    """
    if text.endswith(" ") or any(pair in text for pair in _SPACE_PAIRS):
        return _BEFORE_WORD.split(text)
    return text.split(" ")


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a vocabulary file."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        to_byte = byte_symbols()
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.token_bytes: dict[int, bytes] = {
            i: bytes(to_byte[c] for c in token) for token, i in vocab.items() if token not in self.special
        }
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.ranks = {(vocab[a] << 32) | vocab[b]: rank << 31 for rank, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids = [self.byte_ids[b] for b in word]
        count = len(ids)
        if count < 2:
            return ids
        ranks, merged = self.ranks, self.merged
        leaves = 1 << (count - 2).bit_length() if count > 2 else 1
        tree = [_NONE] * (2 * leaves)
        for i in range(count - 1):
            rank = ranks.get((ids[i] << 32) | ids[i + 1])
            if rank is not None:
                tree[leaves + i] = rank | i
        for node in range(leaves - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, count + 1)), list(range(-1, count))
        while (best := tree[1]) != _NONE:
            at = best & _POSITION
            gone = after[at]
            ids[at] = merged[best >> 31]
            ids[gone] = -1
            right = after[at] = after[gone]
            before[right] = at
            changed = [(at, _NONE)]
            if right < count:
                changed = [(gone, _NONE), (at, ranks.get((ids[at] << 32) | ids[right], _NONE) | at)]
            if (left := before[at]) >= 0:
                changed.append((left, ranks.get((ids[left] << 32) | ids[at], _NONE) | left))
            for leaf, value in changed:
                if value > _NONE:
                    value = _NONE
                node = leaf + leaves
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    if other < value:
                        value = other
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering the pieces it has met."""

    known_bytes = KNOWN_BYTES
    held = held_words = 0

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.special = vocabulary.special
        self.words = word_pattern()
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def encode_new(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens, merged here word by word."""
        known, merge, out = self.known_words, self.vocabulary.merge, []
        if self.held_words > self.known_bytes:
            known.clear()
            self.held_words = 0
        for text in texts:
            words = self.words.findall(text)
            for word in words:
                if word not in known:
                    known[word] = array("I", merge(word.encode())).tobytes()
                    self.held_words += _ENTRY_BYTES + _CHARACTER_BYTES * len(word)
            out.append(b"".join([known[word] for word in words]))
        return out

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces.  A full stop or comma after a word is a word of its own, so both are looked up apart."""
        known, ends = self.known, []
        for piece in new:
            word = piece.rstrip(".,")
            if word != piece and word and word[-1].isalnum():
                ends.append((piece, word))
        plain = new.difference([piece for piece, _ in ends]).union([word for _, word in ends]).difference(known)
        plain = list(plain)
        marks = list({piece[len(word) :] for piece, word in ends})
        ids = self.encode_new([*marks, *[" " + piece for piece in plain]])
        known.update(zip(plain, ids[len(marks) :]))
        mark_ids = dict(zip(marks, ids))
        for piece, word in ends:
            known[piece] = known[word] + mark_ids[piece[len(word) :]]

    def _plain(self, text: str) -> bytes:
        first, *rest = pieces(text)
        known = self.known
        new = set(rest).difference(known)
        if self.held > self.known_bytes:
            known.clear()
            self.held, new = 0, set(rest)
        if new:
            self._learn(new)
            # A piece that ends in a mark is remembered without it too.
            self.held += 2 * _ENTRY_BYTES * len(new) + _CHARACTER_BYTES * sum(map(len, new))
        return self.encode_new([first])[0] + b"".join(map(known.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        special = [s for s in self.special if s in text]
        if not special:
            return self._plain(text)
        parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
        return b"".join(
            array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part) for part in parts
        )


_LOADED: dict[int, tuple[str, Encoder]] = {}


def _encoder(content: str) -> Encoder:
    """The worker's encoder for a vocabulary, built once."""
    key = hash(content)
    if key not in _LOADED or _LOADED[key][0] != content:
        _LOADED.clear()
        _LOADED[key] = (content, Encoder(Vocabulary(content)))
    return _LOADED[key][1]


def read_vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast the text of a vocabulary file (a few megabytes)."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary) -> Column:
    """Token ids of a text column as array<int>; a null text is encoded as the empty one.

    ``vocabulary`` comes from :func:`read_vocabulary`.  Special tokens written
    out in a text become their ids, as the tokenizers library does by default.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in batches:
            encoded = [encoder.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary) -> Column:
    """The text of an array<int> column of token ids; bytes that are not UTF-8 become U+FFFD."""

    @F.arrow_udf(T.StringType())
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _encoder(vocabulary.value).vocabulary.token_bytes.__getitem__
        for rows in batches:
            values = rows.values.to_numpy(zero_copy_only=False)
            ends = rows.offsets.to_numpy()
            yield pa.array(
                [b"".join(map(token, values[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])],
                pa.string(),
            )

    return text(ids)


def encode_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text.

    One row per row of ``documents`` (repeated rows repeat); null text counts as empty.
    """
    vocabulary = read_vocabulary(spark, vocabulary_path)
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    encoded = documents.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    both = encoded.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
