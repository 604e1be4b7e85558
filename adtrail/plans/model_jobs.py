"""Click probability: the chance a shown request gets an attributed click.

Each request is one example: its last accepted impression (ad, app, hour of
day of the impression) and label 1 when it has an ad in the ad index.
Requests shown before a cut-off train the model; later ones are scored.

Features are smoothed click rates of the request's ad, app and hour of day,
computed on the training requests with group-bys (so they scale with the
number of ads and apps, not with the data), shrunk toward the overall rate
by ``prior_weight`` pseudo-requests and fed as log-odds to Spark ML's
logistic regression.  Training rows see rates computed without their own
fold; unseen ads and apps fall back to the overall rate.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.plans.attribution_jobs import ads, latest_impressions
from adtrail.session import work_dir

# Requests shown before 2026-03-07 00:00 UTC train the model.
TRAIN_BEFORE_MS = 1_772_841_600_000

FEATURES = {"ad_id": "ad_rate", "app_id": "app_rate", "hour": "hour_rate"}


def _logit(p: Column) -> Column:
    eps = 1e-6
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.log(q / (F.lit(1.0) - q))


def labelled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    shown = latest_impressions(spark, data_dir).select("request_id", "ad_id", "app_id", "impression_time")
    clicked = ads(spark, data_dir).select("request_id", F.lit(1).alias("_ad"))
    return shown.join(clicked, "request_id", "left").select(
        "request_id",
        "ad_id",
        "app_id",
        "impression_time",
        F.floor((F.col("impression_time") % F.lit(86_400_000)) / F.lit(3_600_000)).cast("int").alias("hour"),
        F.coalesce("_ad", F.lit(0)).alias("label"),
    )


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    train_before_ms: int = TRAIN_BEFORE_MS,
    prior_weight: float = 20.0,
    folds: int = 5,
) -> DataFrame:
    """Scored requests (shown at or after the cut-off): p_click and the true label."""
    work_dir(spark)
    # Materialised once: every feature, the base rate and each training pass reuse it.
    data = labelled_requests(spark, data_dir).checkpoint()
    train = data.where(F.col("impression_time") < train_before_ms)
    score = data.where(F.col("impression_time") >= train_before_ms)
    base = train.agg(F.avg("label")).scalar()

    # Training rows get out-of-fold rates (their own fold left out), so the
    # model is fitted on rates as noisy as those it will meet when scoring.
    train = train.withColumn("_fold", F.pmod(F.xxhash64("request_id"), F.lit(folds)))

    def smoothed(k: Column, n: Column) -> Column:
        return (k + F.lit(prior_weight) * base) / (n + F.lit(prior_weight))

    def encode(df: DataFrame, out_of_fold: bool) -> DataFrame:
        out = df
        for key, name in FEATURES.items():
            total = train.groupBy(key).agg(F.sum("label").alias("_k"), F.count(F.lit(1)).alias("_n"))
            if out_of_fold:
                per_fold = train.groupBy(key, "_fold").agg(F.sum("label").alias("_kf"), F.count(F.lit(1)).alias("_nf"))
                stats = per_fold.join(total, key).select(
                    key, "_fold", smoothed(F.col("_k") - F.col("_kf"), F.col("_n") - F.col("_nf")).alias(name)
                )
                out = out.join(stats, [key, "_fold"], "left")
            else:
                out = out.join(total.select(key, smoothed(F.col("_k"), F.col("_n")).alias(name)), key, "left")
            out = out.withColumn(name, _logit(F.coalesce(F.col(name), F.lit(base))))
        return out

    assembler = VectorAssembler(inputCols=list(FEATURES.values()), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001).fit(
        assembler.transform(encode(train, True))
    )
    scored = model.transform(assembler.transform(encode(score, False)))
    return scored.select(
        "request_id",
        vector_to_array("probability")[1].alias("p_click"),
        F.col("label").cast("int").alias("label"),
    )
