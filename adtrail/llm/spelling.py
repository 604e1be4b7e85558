"""Spelling variants: words that differ by one character, found by grams of variable length.

Grams start short and grow while they are frequent, so common letter runs make
long grams and no gram names very many words.  A word has one gram at each place, and
an edit changes only those that hold the edited character.  Near words
therefore agree in all others.  Of each word the rarest grams are indexed, as many as it
takes for no edit to change them all, which finds every such pair; the pairs are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import run_dir

#: Shortest and longest gram. A word of MIN_LENGTH has more grams than one edit can change.
MIN_GRAM, MAX_GRAM = 2, 6
#: At most this many grams of each length count as frequent.
FREQUENT_GRAMS = 20_000
#: Words shorter or rarer than this take no part.
MIN_LENGTH, MIN_COUNT = 7, 2
#: A form occurs at least this many times as often as its variant.
FORM_FACTOR = 10


def _marked(word: str) -> str:
    """The word between two marks, so that its ends make grams of their own."""
    return f"\x02{word}\x03"


def _all_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = []
        for word in map(_marked, batch["word"].to_pylist()):
            # The longest can't be extended, but which of them are rare counts too.
            grams += [word[i : i + size] for size in range(MIN_GRAM, MAX_GRAM + 1) for i in range(len(word) - size + 1)]
        yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string())], ["gram"])


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """How many places hold each frequent gram; of each length at most FREQUENT_GRAMS."""
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    counts = words.select("word").mapInArrow(_all_grams, "gram string").groupBy("gram").count()
    # The places of one length are no more than all places, which bounds the grams above this share.
    return {row["gram"]: row["count"] for row in counts.where(F.col("count") > places / FREQUENT_GRAMS).collect()}


def grams_of(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and gram for each place of the marked word: the shortest gram that is not frequent."""
    text, found = _marked(word), []
    for start in range(len(text) - MIN_GRAM + 1):
        stop = start + MIN_GRAM
        while stop - start < MAX_GRAM and stop < len(text) and text[start:stop] in frequent:
            stop += 1
        found.append((start, text[start:stop]))
    return found


def indexed_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a word, one of which any near word shares and indexes too."""
    grams = sorted(grams_of(word, frequent), key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))
    # Places that all grams so far have in common: an edit there would change every one of them.
    first, end = 0, len(word) + 2
    for taken, (start, gram) in enumerate(grams, 1):
        first, end = max(first, start), min(end, start + len(gram))
        if first >= end:
            return grams[:taken]
    return grams


def _letters(word: str) -> int:
    """The letters of a word as bits of a long; one edit changes two of them at most."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 63
    return bits


def _index(frequent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, grams = [], [], []
            words = batch["word"].to_pylist()
            for row, word in enumerate(words):
                for place, gram in indexed_grams(word, frequent.value):
                    rows.append(row)
                    places.append(place)
                    grams.append(gram)
            rows = pa.array(rows, pa.int64())
            letters = pa.array(map(_letters, words), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["word"].take(rows), letters.take(rows), pa.array(places, pa.int32()), pa.array(grams, pa.string())],
                ["word", "letters", "place", "gram"],
            )

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different words (column ``word``, each once) that one inserted, deleted or
    replaced character turns into each other; each pair comes once."""
    spark = words.sparkSession
    path = run_dir(spark, "grams")
    frequent = spark.sparkContext.broadcast(frequent_grams(words))
    words.select("word").mapInArrow(_index(frequent), "word string, letters long, place int, gram string").write.parquet(path)
    index = spark.read.parquet(path).withColumn("size", F.length("word"))
    # A gram before the edit keeps its place; one behind it moves with the word's length.
    shifts = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(moved).alias("moved")) for longer, moved in ((0, 0), (1, 0), (1, 1))])
    asked = index.select("gram", "word", "letters", "place", "size", F.explode(shifts).alias("_s")).select(
        "gram", (F.col("place") + F.col("_s.moved")).alias("place"), (F.col("size") + F.col("_s.longer")).alias("size"),
        F.col("word").alias("a"), F.col("letters").alias("a_letters"), (F.col("_s.longer") == 1).alias("longer"),
    )
    met = asked.join(index.withColumnRenamed("word", "b"), ["gram", "place", "size"])
    # Most words that share a gram differ in many letters, which is seen sooner than their distance.
    alike = F.bit_count(F.col("a_letters").bitwiseXOR(F.col("letters"))) <= 2
    once = F.col("longer") | (F.col("a") < F.col("b"))
    return met.where(alike & once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Each step doubles the way a word has come."""
    spark = forms.sparkSession
    base, step = run_dir(spark, "roots"), 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{base}/0")
    while True:
        roots = spark.read.parquet(f"{base}/{step}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        step += 1
        moved.select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{base}/{step}")


def group_variants(words: DataFrame) -> DataFrame:
    """Each word with the more usual word that it is probably a variant of.

    Takes one row for each occurrence (column ``word``); nulls don't count.  Returns
    ``word``, ``form`` (its near word of most occurrences, of equals the first in
    code-point order, if that occurs FORM_FACTOR times as often), ``root`` (the
    last form on the way from word to form, the word itself if it has none), ``n``
    (occurrences), ``n_near`` and ``form_n``.
    """
    spark = words.sparkSession
    path = run_dir(spark, "words")
    counts = words.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    pairs = near_words(counts)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    other = counts.select(F.col("word").alias("b"), F.col("n").alias("other_n"))
    near = both.join(other, "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "b")).alias("best")
    )
    usual = -F.col("best.n") >= FORM_FACTOR * F.col("n")
    counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    found = forms.join(_roots(forms.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
