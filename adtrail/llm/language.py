"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur in a reference
text of each language.  The suffix automaton of a reference finds those matches
in one step per byte.  The language that needs the fewest phrases fits best.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.automaton import SuffixAutomaton
from adtrail.session import table_path

#: Rows per language that references are made of, and the letters taken from each and in all.
SAMPLE_DOCUMENTS = 48
SAMPLE_BYTES_EACH = 4_000
REFERENCE_BYTES = 40_000
#: Phrases end at multiples of this many bytes, so that long texts are parsed side by side.
SEGMENT_BYTES = 512
#: Bytes parsed at once in a task.
_STRIDE_BYTES = 1 << 23
UNKNOWN = "und"

#: ASCII letters become lower case and all other ASCII a space; bytes of other letters stay.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def folded(text: str) -> bytes:
    """Lower-case letters of a text, with single spaces between the words."""
    return b" ".join(text.lower().encode().translate(_FOLD).split())


@dataclass
class Model:
    """Parsing tables by language: next state by (state, byte class), negative where a phrase ends."""

    languages: list[str]
    classes: np.ndarray
    tables: list[np.ndarray]
    phrase_bits: float


#: Byte classes: 0 is padding and changes nothing, 1 is a byte that no reference has.
_PAD, _NEW = 0, 1


def build_model(references: dict[str, bytes]) -> Model:
    """Turn reference texts into parsing tables; a language with an empty one is left out."""
    references = {language: text for language, text in references.items() if text}
    symbols = sorted(set().union(*references.values())) if references else []
    classes = np.full(256, _NEW, np.uint8)
    classes[symbols] = np.arange(2, 2 + len(symbols))
    width = 2 + len(symbols)
    tables = []
    for language in sorted(references):
        after = SuffixAutomaton.of(references[language]).after
        start = np.zeros(width, np.int64)
        for symbol, target in after[0].items():
            start[classes[symbol]] = target * width
        # Without a transition the phrase ends and the byte begins the next one.
        table = np.tile(-1 - start, (len(after), 1))
        table[:, _PAD] = np.arange(len(after)) * width
        table[0] = np.where(start > 0, start, -1)
        table[0, _PAD] = 0
        rows = [(state, classes[symbol], target) for state, step in enumerate(after) for symbol, target in step.items()]
        state, symbol, target = map(np.array, zip(*rows))
        table[state, symbol] = target * width
        tables.append(table.astype(np.int32).ravel())
    return Model(sorted(references), classes, tables, math.log2(max(map(len, references.values()), default=0) + 2))


def count_phrases(texts: list[bytes], model: Model) -> np.ndarray:
    """Phrases by text and language."""
    parts = np.array([-(-len(t) // SEGMENT_BYTES) for t in texts], np.int64)
    lanes = np.frombuffer(
        b"".join(t.ljust(n * SEGMENT_BYTES, b"\0") for t, n in zip(texts, parts.tolist())), np.uint8
    ).reshape(-1, SEGMENT_BYTES)
    classes = model.classes.copy()
    classes[0] = _PAD
    steps = np.ascontiguousarray(classes[lanes].T)
    owner = np.repeat(np.arange(len(texts)), parts)
    out = np.zeros((len(texts), len(model.tables)))
    for language, table in enumerate(model.tables):
        state = np.zeros(len(lanes), np.int32)
        ended = np.zeros(len(lanes), np.int32)
        for symbols in steps:
            state = table[state + symbols]
            over = state < 0
            ended += over
            np.bitwise_xor(state, -1, out=state, where=over)  # -1 - x
        out[:, language] = np.bincount(owner, ended + (state > 0), len(texts))
    return out


def learn(documents: DataFrame, training: Column) -> Model:
    """Fit references on a bounded sample of the labelled rows for which ``training`` holds.

    The sample is fixed by a hash of doc_id: SAMPLE_DOCUMENTS rows a language.
    Languages are the distinct non-null values of ``lang``, assumed to be few.
    """
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = documents.where(training & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = labelled.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS)
    ids = [row.doc_id for row in chosen.select("doc_id").distinct().collect()]
    # Runs of ASCII other than letters shrink first: a text may begin with a long table of numbers.
    letters = F.ltrim(F.regexp_replace("text", r"[\x00-@\[-`{-\x7F]+", " "))
    sample = labelled.where(F.col("doc_id").isin(ids)).select(
        "lang", "doc_id", F.substring(letters, 1, SAMPLE_BYTES_EACH).alias("text")
    )
    texts: dict[str, list[bytes]] = defaultdict(list)
    for row in sorted(sample.distinct().collect()):
        texts[row.lang].append(folded(row.text)[:SAMPLE_BYTES_EACH])
    return build_model({k: b" ".join(v)[:REFERENCE_BYTES] for k, v in texts.items()})


def identify(text: Column, model) -> Column:
    """Language and score of a text column, given a broadcast model.

    The score is the chance of the language if each phrase costs the bits that
    name a place in the reference, all languages being equally likely before.
    A text that is null or has no letter is UNKNOWN with score 0.
    """

    @F.arrow_udf(T.StructType().add("language", "string").add("score", "double"))
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = model.value
        for rows in batches:
            names, scores = [], []

            def judge(texts: list[bytes]) -> None:
                phrases = count_phrases(texts, fitted)
                names.extend(fitted.languages[i] for i in phrases.argmin(axis=1).tolist())
                extra = phrases - phrases.min(axis=1, keepdims=True)
                scores.extend((1 / np.exp2(-extra * fitted.phrase_bits).sum(axis=1)).tolist())

            held, size = [], 0
            for row in rows:
                held.append(folded(row.as_py() or "") if fitted.languages else b"")
                size += len(held[-1])
                if size > _STRIDE_BYTES:
                    judge(held)
                    held, size = [], 0
            if fitted.languages:
                judge(held)
            else:
                names, scores = [UNKNOWN] * len(rows), [0.0] * len(rows)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    # Called nondeterministic so that a filter on the result does not compute it twice.
    found = best.asNondeterministic()(F.coalesce(text, F.lit("")))
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(unknown)


def held_out() -> Column:
    """A fixed fifth of all doc_ids, never learned from; a null doc_id belongs to it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def with_language(documents: DataFrame) -> DataFrame:
    """Add ``held_out``, ``lang_pred`` and ``score`` to documents, learning from their own labels."""
    model = documents.sparkSession.sparkContext.broadcast(learn(documents, ~held_out()))
    found = documents.withColumn("held_out", held_out()).withColumn("_found", identify(F.col("text"), model))
    return found.withColumns({"lang_pred": F.col("_found.language"), "score": F.col("_found.score")}).drop("_found")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; repeated rows repeat."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    return with_language(documents).select("doc_id", "held_out", "lang_pred", "score")
