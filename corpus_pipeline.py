"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as Parquet in the shared folder, so a
stage that is repeated after a failure does not repeat its predecessors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import language, packing, secret_scan, simhash, substrings
from adtrail.session import run_dir, table_path


def _with_text(documents: DataFrame, text, columns: list[str]) -> DataFrame:
    """Documents with a new text and its length."""
    changed = documents.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null text or no letter) and fill in missing language labels.

    A label stays missing if there are none to learn languages from.
    """
    model = spark.sparkContext.broadcast(language.learn(docs, ~language.held_out()))
    kept = docs.where(F.col("text").rlike(r"\p{L}"))
    found = kept.withColumn("_found", language.identify(F.col("text"), model)["language"])
    known = F.when(F.col("_found") != language.UNKNOWN, F.col("_found"))
    return found.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-copy group; rows without doc_id stay.

    Different texts under that doc_id stay as well.
    """
    groups = simhash.group_near_copies(docs.select("doc_id", "text"))
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left.

    What stays keeps its line breaks and indentation.
    """
    cut = substrings.cut_repeats(docs)
    return _with_text(cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")), F.col("text"), docs.columns)


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and the credential parts linked to them."""
    found = secret_scan.with_secrets(docs)
    return _with_text(found, secret_scan.redacted(F.col("text"), F.col("secrets")), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them, token ids included, in training sequences."""
    return packing.training_sequences(docs)


STAGES = [
    ("language", known_languages),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", new_passages),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    base = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
