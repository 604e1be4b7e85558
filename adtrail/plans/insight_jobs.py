"""Jobs that explain the traffic: clicks that led to no ad, odd click rhythms, ad space to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.validation import click_rejected, impression_rejected, one_per_seq
from adtrail.operators.attribution import attribute, store_as_impressions
from adtrail.operators.distribution import running_counts
from adtrail.plans import inputs
from adtrail.plans.attribution_jobs import outcomes
from adtrail.plans.inputs import ACCEPTED_EVENTS_SQL, outcomes_sql
from adtrail.plans.store_jobs import OUTCOMES_OVER_STORE_SQL
from adtrail.sources import tables

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# ---------------------------------------------------------------- lost clicks


def _ignoring_case(request_id: Column) -> Column:
    """A request id with A-Z in lower case and all else as it is."""
    return F.translate(request_id, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def explain_lost_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click that led to no ad, with the first reason that applies.

    ``rejected_click``: the click itself was not accepted.  ``before_impression``: it is
    dated before its impression.  ``late_impression``: the impression came after the
    wait allowed.  ``rejected_impression``: the impression was not accepted.
    ``changed_id``: an impression has the same request id but for upper and lower
    case.  ``no_impression``: there is none.
    """
    columns = ["seq", "request_id", "click_time"]
    rejected = one_per_seq(click_rejected(tables.click_events(spark, data_dir))).select(*columns, F.lit("rejected_click").alias("reason"))

    accepted = inputs.impression_rows(spark, data_dir).select("seq", "request_id", "impression_time", "arrival_time")
    stored = tables.load(spark, data_dir, "impression_store").select("request_id", "impression_time")
    known = store_as_impressions(stored).unionByName(accepted)
    found = attribute(known, inputs.click_rows(spark, data_dir), keep_choice=True, impression_columns=["impression_time"])

    # One row for each id, so that an id with very many clicks can be split over tasks.
    refused = impression_rejected(tables.impression_events(spark, data_dir)).select(F.col("request_id").alias("refused")).distinct()
    alike = known.select(_ignoring_case(F.col("request_id")).alias("alike")).distinct()
    lost = found.where("status != 'attributed'")
    lost = lost.join(refused, F.col("request_id") == F.col("refused"), "left")
    lost = lost.join(alike, _ignoring_case(F.col("request_id")) == F.col("alike"), "left")
    reason = (
        F.when(F.col("status") == "invalid", "before_impression")
        .when(F.col("next_arrival").isNotNull(), "late_impression")
        .when(F.col("refused").isNotNull(), "rejected_impression")
        .when(F.col("alike").isNotNull(), "changed_id")
        .otherwise("no_impression")
    )
    return rejected.unionByName(lost.select(*columns, reason.alias("reason")))


EXPLAIN_LOST_CLICKS_SQL = (
    OUTCOMES_OVER_STORE_SQL
    + """
SELECT e.seq, e.request_id, e.click_time,
       CASE WHEN o.seq IS NULL THEN 'rejected_click'
            WHEN o.found THEN 'before_impression'
            WHEN EXISTS (SELECT 1 FROM imp i WHERE i.request_id = e.request_id) THEN 'late_impression'
            WHEN EXISTS (SELECT 1 FROM impression_events i WHERE i.request_id = e.request_id) THEN 'rejected_impression'
            WHEN EXISTS (SELECT 1 FROM imp i WHERE
              translate(i.request_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              = translate(e.request_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) THEN 'changed_id'
            ELSE 'no_impression' END AS reason
FROM (SELECT DISTINCT ON (seq) * FROM click_events) e LEFT JOIN outcomes o ON o.seq = e.seq
WHERE o.seq IS NULL OR NOT o.found OR o.click_time < o.impression_time"""
)

# ---------------------------------------------------------------- click rhythm

#: Critical value of the two-sample Kolmogorov-Smirnov test at the 1% level.
KS_CRITICAL = 1.628


def unusual_delays(delays: DataFrame, critical: float = KS_CRITICAL) -> DataFrame:
    """Compare the delays of each app's clicks with those of all other apps' clicks.

    Takes ``app_id`` and ``delay``.  ``distance`` is the greatest difference between the
    two cumulative shares.  It lies at one of the app's own delays or just before
    one, since in between only the other apps' share grows; so the work grows with the
    clicks and not with apps times delays.
    """
    counts = delays.groupBy("app_id", "delay").agg(F.count("*").alias("here"))
    own = running_counts(counts, ["app_id"], "delay", "here")
    everyone = running_counts(counts.groupBy("delay").agg(F.sum("here").alias("all_here")), [], "delay", "all_here")
    both = own.join(everyone.select("delay", "all_here", F.col("upto").alias("all_upto"), F.col("total").alias("all_total")), "delay")
    n, m = F.col("total"), F.col("all_total") - F.col("total")

    def gap(own_count: Column, all_count: Column) -> Column:
        return F.abs(own_count / n - F.try_divide(all_count - own_count, m))

    widest = F.greatest(
        gap(F.col("upto"), F.col("all_upto")), gap(F.col("upto") - F.col("here"), F.col("all_upto") - F.col("all_here"))
    )
    found = both.groupBy("app_id").agg(F.first("total").alias("clicks"), F.first(m).alias("others"), F.max(widest).alias("distance"))
    limit = critical * F.sqrt(F.try_divide(F.col("clicks") + F.col("others"), F.col("clicks").cast("double") * F.col("others")))
    return found.select("app_id", "clicks", "distance", F.coalesce(F.col("distance") > limit, F.lit(False)).alias("suspicious"))


def find_suspicious_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apps whose clicks follow their impressions in another rhythm than elsewhere, a sign of made-up clicks."""
    clicks = outcomes(spark, data_dir, impression_columns=["app_id", "impression_time"]).where("status = 'attributed'")
    return unusual_delays(clicks.select("app_id", (F.col("click_time") - F.col("impression_time")).alias("delay")))


FIND_SUSPICIOUS_APPS_SQL = (
    outcomes_sql()
    + """,
delays AS (SELECT coalesce('a' || app_id, '') AS app, app_id, click_time - impression_time AS delay
           FROM outcomes WHERE status = 'attributed'),
per_app AS (SELECT app, any_value(app_id) AS app_id, count(*) AS n, (SELECT count(*) FROM delays) - count(*) AS m
            FROM delays GROUP BY app),
here AS (SELECT app, delay, count(*) AS c FROM delays GROUP BY ALL),
everyone AS (SELECT delay, sum(count(*)) OVER (ORDER BY delay) AS upto FROM delays GROUP BY delay),
-- Every app at every delay, whether it has clicks with that delay or not.
shares AS (SELECT a.app, sum(coalesce(c, 0)) OVER (PARTITION BY a.app ORDER BY e.delay) AS mine,
                  mine / n AS own, (e.upto - mine) / nullif(m, 0) AS others
           FROM per_app a CROSS JOIN everyone e LEFT JOIN here h ON h.app = a.app AND h.delay = e.delay),
widest AS (SELECT app, max(abs(own - others)) AS distance FROM shares GROUP BY app)
SELECT app_id, n AS clicks, distance,
       coalesce(distance > 1.628 * sqrt((n + m) / nullif(n::DOUBLE * m, 0)), false) AS suspicious
FROM per_app JOIN widest USING (app)"""
)

# ---------------------------------------------------------------- ad space

#: 2026-03-08 00:00 UTC.
FORECAST_FROM = 1_772_928_000_000
#: Days before the forecast that it learns from.
HISTORY_DAYS = 6


def forecast_ad_space(
    spark: SparkSession, data_dir: str, start: int = FORECAST_FROM, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Expected and actual impressions of every app in each hour of the day from ``start`` (epoch ms).

    An app's daily average over the last days is spread over the hours as all
    apps' impressions were.  Most apps have few impressions an hour, so their own
    hours would mostly tell chance.  Only what had arrived by ``start`` is used.
    """
    seen = inputs.impressions(spark, data_dir).where("app_id IS NOT NULL")
    early = F.col("arrival_time") < start
    recent = early & (F.col("impression_time") >= start - history_days * DAY_MS)
    that_day = (F.col("impression_time") >= start) & (F.col("impression_time") < start + DAY_MS)
    hour = F.floor(F.pmod(F.col("impression_time") - start, F.lit(DAY_MS)) / HOUR_MS).alias("hour")
    counts = seen.groupBy("app_id", hour).agg(
        F.count_if(early).alias("known"), F.count_if(recent).alias("recent"), F.count_if(that_day).alias("actual")
    )
    # At most 24 rows: one for each hour of the day.
    spread = counts.groupBy("hour").agg(F.sum("recent").alias("of_hour"))
    shares = spread.agg(F.map_from_entries(F.collect_list(F.struct("hour", "of_hour")))).scalar()
    actual = F.map_from_entries(F.collect_list(F.struct("hour", "actual")))
    apps = counts.groupBy("app_id").agg(F.sum("known").alias("known"), F.sum("recent").alias("recent"), actual.alias("actual"))
    apps = apps.where("known > 0").withColumn("shares", shares)
    hours = apps.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour"))
    of_all = F.aggregate(F.map_values("shares"), F.lit(0).cast("long"), lambda a, b: a + b)
    share = F.coalesce(F.try_divide(F.try_element_at("shares", F.col("hour")), of_all), F.lit(0.0))
    return hours.select(
        "app_id",
        (F.lit(start) + F.col("hour") * HOUR_MS).alias("hour_start"),
        (F.col("recent") / history_days * share).alias("expected"),
        F.coalesce(F.try_element_at("actual", F.col("hour")), F.lit(0).cast("long")).alias("actual"),
    )


FORECAST_AD_SPACE_SQL = (
    ACCEPTED_EVENTS_SQL
    + f""",
seen AS (SELECT *, (impression_time // {HOUR_MS}) % 24 AS hour, arrival_time < {FORECAST_FROM} AS early,
                early AND impression_time >= {FORECAST_FROM - HISTORY_DAYS * DAY_MS} AS recent
         FROM imp WHERE app_id IS NOT NULL)
SELECT app_id, {FORECAST_FROM} + h * {HOUR_MS} AS hour_start,
       coalesce((SELECT count(*) FROM seen s WHERE recent AND s.app_id = a.app_id) / {HISTORY_DAYS}
         * (SELECT count(*) FROM seen WHERE recent AND hour = h) / nullif((SELECT count(*) FROM seen WHERE recent), 0), 0) AS expected,
       (SELECT count(*) FROM seen s WHERE s.app_id = a.app_id
          AND impression_time // {HOUR_MS} = {FORECAST_FROM // HOUR_MS} + h) AS actual
FROM (SELECT DISTINCT app_id FROM seen WHERE early) a, range(24) hours(h)"""
)
