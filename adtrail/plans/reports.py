"""Reports over attributed ads, outcomes and the raw event feeds.

Days and hours are UTC and computed from epoch milliseconds with integer
arithmetic, so results do not depend on the session time zone.  Each
``*_SQL`` constant states the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.operators.asof import nearest_impressions
from adtrail.operators.attribution import choose
from adtrail.operators.quantiles import exact_percentiles
from adtrail.operators.sketches import heavy_hitters
from adtrail.plans import inputs
from adtrail.plans.attribution_jobs import ads, latest_impressions, outcomes
from adtrail.plans.inputs import ACCEPTED_EVENTS_SQL, outcomes_sql
from adtrail.schemas import IMPRESSION_PAYLOAD
from adtrail.settings import CLICK_TTL_MS
from adtrail.sources import tables

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond column."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(col / F.lit(DAY_MS)).cast("int"))


def floor_to(ms: str, width: int) -> Column:
    return (F.floor(F.col(ms) / F.lit(width)) * F.lit(width)).cast("long")


# ---------------------------------------------------------------- click-through and spend


def ctr_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad: requests shown (by the last impression) and how many became that ad's clicks."""
    shown = latest_impressions(spark, data_dir).select("request_id", "ad_id")
    clicked = ads(spark, data_dir).select("request_id", F.struct("ad_id").alias("_clicked"))
    joined = shown.join(clicked, "request_id", "left")
    return joined.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("_clicked") == F.struct("ad_id")).alias("clicked"),
    ).withColumn("ctr", F.col("clicked") / F.col("impressions"))


CTR_BY_AD_SQL = (
    outcomes_sql()
    + """
SELECT l.ad_id, count(*) AS impressions, count(CASE WHEN a.request_id IS NOT NULL AND a.ad_id IS NOT DISTINCT FROM l.ad_id THEN 1 END) AS clicked,
       count(CASE WHEN a.request_id IS NOT NULL AND a.ad_id IS NOT DISTINCT FROM l.ad_id THEN 1 END) / count(*) AS ctr
FROM latest l LEFT JOIN ads a ON a.request_id = l.request_id GROUP BY l.ad_id"""
)


def ctr_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: requests shown (by the last impression) and ads attributed to it."""
    shown = latest_impressions(spark, data_dir).select("app_id", F.lit(1).alias("_s"), F.lit(0).alias("_c"))
    clicked = ads(spark, data_dir).select("app_id", F.lit(0).alias("_s"), F.lit(1).alias("_c"))
    agg = shown.unionByName(clicked).groupBy("app_id").agg(
        F.sum("_s").cast("long").alias("impressions"), F.sum("_c").cast("long").alias("clicked")
    )
    return agg.withColumn(
        "ctr", F.when(F.col("impressions") > 0, F.col("clicked") / F.col("impressions"))
    )


CTR_BY_APP_SQL = (
    outcomes_sql()
    + """
SELECT app_id, sum(s)::BIGINT AS impressions, sum(c)::BIGINT AS clicked,
       CASE WHEN sum(s) > 0 THEN sum(c) / sum(s) END AS ctr
FROM (SELECT app_id, 1 AS s, 0 AS c FROM latest UNION ALL SELECT app_id, 0, 1 FROM ads)
GROUP BY app_id"""
)


def _daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        ads(spark, data_dir)
        .groupBy("app_id", utc_day("click_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("ads"), F.sum("advertiser_cost").alias("spend"))
    )


def spend_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertiser spend per app and UTC day of the click, over attributed ads."""
    return _daily_spend(spark, data_dir)


SPEND_BY_APP_DAY_SQL = (
    outcomes_sql()
    + """
SELECT app_id, CAST(to_timestamp(click_time // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS ads,
       sum(advertiser_cost) AS spend
FROM ads GROUP BY ALL"""
)


def app_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day, the spend that day and the app's cumulative spend so far."""
    daily = _daily_spend(spark, data_dir)
    upto = Window.partitionBy("app_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("app_id", "day", "spend", F.sum("spend").over(upto).alias("cumulative_spend"))


APP_RUNNING_SPEND_SQL = (
    outcomes_sql()
    + """,
daily AS (SELECT app_id, CAST(to_timestamp(click_time // 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
                 sum(advertiser_cost) AS spend FROM ads GROUP BY ALL)
SELECT app_id, day, spend, sum(spend) OVER (PARTITION BY app_id ORDER BY day) AS cumulative_spend FROM daily"""
)


def top_ads_by_clicks(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` ads by attributed requests, ties broken by ad id."""
    per_ad = ads(spark, data_dir).groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicked"))
    best = per_ad.orderBy(F.desc("clicked"), F.asc_nulls_last("ad_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("clicked"), F.asc_nulls_last("ad_id"))).alias("rank")
    return best.select(rank, "ad_id", "clicked")


TOP_ADS_BY_CLICKS_SQL = (
    outcomes_sql()
    + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ad_id) AS INTEGER) AS rank, ad_id, count(*) AS clicked
FROM ads GROUP BY ad_id ORDER BY rank LIMIT 100"""
)


def ad_rank_within_app(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` ads of each app by attributed requests."""
    per_ad = ads(spark, data_dir).groupBy("app_id", "ad_id").agg(F.count(F.lit(1)).alias("clicked"))
    order = Window.partitionBy("app_id").orderBy(F.desc("clicked"), F.asc_nulls_last("ad_id"))
    ranked = per_ad.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("app_id", "rank", "ad_id", "clicked")


AD_RANK_WITHIN_APP_SQL = (
    outcomes_sql()
    + """
SELECT * FROM (
  SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY count(*) DESC, ad_id) AS INTEGER) AS rank,
         ad_id, count(*) AS clicked
  FROM ads GROUP BY app_id, ad_id) WHERE rank <= 10"""
)


# ---------------------------------------------------------------- delays and waits


def click_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact delay percentiles (impression to click) of attributed clicks per UTC day."""
    delays = (
        outcomes(spark, data_dir, impression_columns=["impression_time"])
        .where(F.col("status") == "attributed")
        .select(utc_day("click_time").alias("day"), (F.col("click_time") - F.col("impression_time")).alias("delay"))
    )
    pct = exact_percentiles(delays, ["day"], "delay", [50, 90, 99])
    return pct.select("day", "n", "p50", "p90", "p99", F.col("max_delay"))


CLICK_DELAY_PERCENTILES_SQL = (
    outcomes_sql()
    + """,
d AS (SELECT CAST(to_timestamp(click_time // 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
             click_time - impression_time AS delay FROM outcomes WHERE status = 'attributed')
SELECT day, count(*) AS n,
       CAST(quantile_disc(delay, 0.5) AS BIGINT) AS p50, CAST(quantile_disc(delay, 0.9) AS BIGINT) AS p90,
       CAST(quantile_disc(delay, 0.99) AS BIGINT) AS p99, max(delay) AS max_delay
FROM d GROUP BY day"""
)


def approx_click_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quantiles per app from a bounded-memory quantile summary."""
    delays = (
        outcomes(spark, data_dir, impression_columns=["impression_time", "app_id"])
        .where(F.col("status") == "attributed")
        .select("app_id", (F.col("click_time") - F.col("impression_time")).alias("delay"))
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000)
    agg = delays.groupBy("app_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("app_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q50", "q90", "q99"])])


def wait_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long early clicks waited for their impression, per hour of click arrival."""
    waited = outcomes(spark, data_dir, keep_choice=True, impression_columns=["impression_time"]).where(
        F.col("waited") & F.col("status").isin("attributed", "invalid")
    )
    wait = F.col("impression_arrival") - F.col("arrival_time")
    return (
        waited.groupBy(floor_to("arrival_time", HOUR_MS).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("waited_clicks"), F.max(wait).alias("max_wait"), F.avg(wait).alias("mean_wait"))
    )


WAIT_TIME_PROFILE_SQL = (
    outcomes_sql()
    + """
SELECT (arrival_time // 3600000) * 3600000 AS hour_start, count(*) AS waited_clicks,
       max(impression_arrival - arrival_time) AS max_wait, avg(impression_arrival - arrival_time) AS mean_wait
FROM outcomes WHERE waited AND status IN ('attributed', 'invalid') GROUP BY ALL"""
)


def expired_clicks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that never found their impression in time, per hour of click time."""
    expired = outcomes(spark, data_dir, impression_columns=["impression_time"]).where(F.col("status") == "expired")
    return expired.groupBy(floor_to("click_time", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("expired"), F.countDistinct("request_id").alias("distinct_requests")
    )


EXPIRED_CLICKS_BY_HOUR_SQL = (
    outcomes_sql()
    + """
SELECT (click_time // 3600000) * 3600000 AS hour_start, count(*) AS expired,
       count(DISTINCT request_id) AS distinct_requests
FROM outcomes WHERE status = 'expired' GROUP BY ALL"""
)


def missed_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expired clicks whose impression did arrive, only too late."""
    missed = outcomes(spark, data_dir, keep_choice=True, impression_columns=["impression_time"]).where(
        (F.col("status") == "expired") & F.col("next_arrival").isNotNull()
    )
    return missed.select(
        "seq",
        "request_id",
        "click_time",
        F.col("next_arrival").alias("first_arrival"),
        (F.col("next_arrival") - (F.col("click_time") + F.lit(CLICK_TTL_MS))).alias("late_by"),
    )


MISSED_ATTRIBUTIONS_SQL = (
    outcomes_sql()
    + """
SELECT o.seq, o.request_id, o.click_time, f.first_arrival, f.first_arrival - (o.click_time + 300000) AS late_by
FROM outcomes o JOIN (SELECT request_id, min(arrival_time) AS first_arrival FROM imp GROUP BY 1) f
  ON f.request_id = o.request_id
WHERE o.status = 'expired'"""
)


# TTL values ttl_sensitivity compares, in milliseconds (1, 5, 15 and 60 minutes).
TTL_STEPS_MS = [60_000, 300_000, 900_000, 3_600_000]


def ttl_sensitivity(spark: SparkSession, data_dir: str, ttls: list[int] | None = None) -> DataFrame:
    """Outcome and ad counts for several click time-to-live values.

    The impressions before and after each click do not depend on the TTL, so
    the as-of lookup runs once and only the final choice is repeated.
    """
    ttls = ttls or TTL_STEPS_MS
    clicks = inputs.click_rows(spark, data_dir)
    found = nearest_impressions(inputs.impression_rows(spark, data_dir), clicks, ["impression_time"])
    per_ttl = found.withColumn("ttl_ms", F.explode(F.array(*[F.lit(t).cast("long") for t in ttls])))
    rows = choose(per_ttl, F.col("ttl_ms"), None).select("ttl_ms", "request_id", "status")
    return rows.groupBy("ttl_ms").agg(
        F.count(F.when(F.col("status") == "attributed", 1)).alias("attributed"),
        F.count(F.when(F.col("status") == "invalid", 1)).alias("invalid"),
        F.count(F.when(F.col("status") == "expired", 1)).alias("expired"),
        F.countDistinct(F.when(F.col("status") == "attributed", F.col("request_id"))).alias("ads"),
    )


def ttl_sensitivity_sql() -> str:
    parts = []
    for t in TTL_STEPS_MS:
        parts.append(
            "SELECT * FROM (" + outcomes_sql(t) + f"""
SELECT {t}::BIGINT AS ttl_ms, count(CASE WHEN status = 'attributed' THEN 1 END) AS attributed,
       count(CASE WHEN status = 'invalid' THEN 1 END) AS invalid,
       count(CASE WHEN status = 'expired' THEN 1 END) AS expired,
       count(DISTINCT CASE WHEN status = 'attributed' THEN request_id END) AS ads FROM outcomes)"""
        )
    return "\nUNION ALL\n".join(parts)


TTL_SENSITIVITY_SQL = ttl_sensitivity_sql()


# ---------------------------------------------------------------- traffic shape


def _first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: first impression and click arrival, last event arrival, app of the last impression."""
    imps = inputs.impressions(spark, data_dir).select(
        "request_id",
        F.col("arrival_time").alias("_ia"),
        F.lit(None).cast("long").alias("_ca"),
        F.struct("arrival_time", "seq", "app_id").alias("_last"),
    )
    clicks = inputs.clicks(spark, data_dir).select(
        "request_id",
        F.lit(None).cast("long").alias("_ia"),
        F.col("arrival_time").alias("_ca"),
        F.lit(None).cast(imps.schema["_last"].dataType).alias("_last"),
    )
    return (
        imps.unionByName(clicks)
        .groupBy("request_id")
        .agg(
            F.min("_ia").alias("fi"),
            F.min("_ca").alias("fc"),
            F.min(F.coalesce("_ia", "_ca")).alias("first_any"),
            F.max(F.coalesce("_ia", "_ca")).alias("last_any"),
            F.max("_last")["app_id"].alias("app_id"),
        )
    )


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request rate, click-first and incomplete shares, and the gap between the two arrivals."""
    per = _first_arrivals(spark, data_dir)
    both = F.col("fi").isNotNull() & F.col("fc").isNotNull()
    gap = F.when(both, F.abs(F.col("fi") - F.col("fc")))
    agg = per.agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("first_any").alias("_lo"),
        F.max("last_any").alias("_hi"),
        F.count(F.when(both & (F.col("fc") < F.col("fi")), 1)).alias("_cf"),
        F.count(F.when(both, 1)).alias("_both"),
        F.min(gap).alias("min_gap_ms"),
        F.max(gap).alias("max_gap_ms"),
    )
    return agg.select(
        "requests",
        F.try_divide("requests", (F.col("_hi") - F.col("_lo")) / F.lit(1000.0)).alias("requests_per_s"),
        F.try_divide("_cf", "_both").alias("click_first_share"),
        F.try_divide(F.col("requests") - F.col("_both"), "requests").alias("incomplete_share"),
        "min_gap_ms",
        "max_gap_ms",
    )


DELIVERY_PROFILE_SQL = (
    ACCEPTED_EVENTS_SQL
    + """,
per AS (SELECT request_id, min(CASE WHEN k = 'i' THEN arrival_time END) AS fi,
               min(CASE WHEN k = 'c' THEN arrival_time END) AS fc
        FROM (SELECT request_id, arrival_time, 'i' AS k FROM imp UNION ALL
              SELECT request_id, arrival_time, 'c' FROM clk) GROUP BY request_id),
span AS (SELECT max(arrival_time) - min(arrival_time) AS s FROM (SELECT arrival_time FROM imp UNION ALL
                                                                  SELECT arrival_time FROM clk))
SELECT count(*) AS requests, count(*) / ((SELECT s FROM span) / 1000.0) AS requests_per_s,
       count(CASE WHEN fc < fi THEN 1 END) / count(fi + fc) AS click_first_share,
       count(CASE WHEN fi IS NULL OR fc IS NULL THEN 1 END) / count(*) AS incomplete_share,
       min(abs(fi - fc)) AS min_gap_ms, max(abs(fi - fc)) AS max_gap_ms
FROM per"""
)


def click_first_share_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, how often a request's first click arrives before its first impression."""
    per = _first_arrivals(spark, data_dir).where(F.col("fi").isNotNull() & F.col("fc").isNotNull())
    agg = per.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("paired"), F.count(F.when(F.col("fc") < F.col("fi"), 1)).alias("click_first")
    )
    return agg.withColumn("share", F.col("click_first") / F.col("paired"))


CLICK_FIRST_SHARE_BY_APP_SQL = (
    outcomes_sql()
    + """,
per AS (SELECT request_id, min(CASE WHEN k = 'i' THEN arrival_time END) AS fi,
               min(CASE WHEN k = 'c' THEN arrival_time END) AS fc
        FROM (SELECT request_id, arrival_time, 'i' AS k FROM imp UNION ALL
              SELECT request_id, arrival_time, 'c' FROM clk) GROUP BY request_id)
SELECT l.app_id, count(*) AS paired, count(CASE WHEN fc < fi THEN 1 END) AS click_first,
       count(CASE WHEN fc < fi THEN 1 END) / count(*) AS share
FROM per JOIN latest l USING (request_id) WHERE fi IS NOT NULL AND fc IS NOT NULL GROUP BY l.app_id"""
)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per kind and lag bucket (arrival time minus event time)."""
    imps = tables.impression_events(spark, data_dir).select(
        "seq", F.lit("impression").alias("kind"), F.col("impression_time").alias("t"), "arrival_time"
    ).dropDuplicates(["seq"])
    clicks = tables.click_events(spark, data_dir).select(
        "seq", F.lit("click").alias("kind"), F.col("click_time").alias("t"), "arrival_time"
    ).dropDuplicates(["seq"])
    events = imps.unionByName(clicks).where(F.col("t").isNotNull() & (F.col("t") >= 0))
    lag = F.col("arrival_time") - F.col("t")
    bucket = (
        F.when(lag < 0, "future")
        .when(lag < 1_000, "lt_1s")
        .when(lag < 60_000, "lt_1m")
        .when(lag < 300_000, "lt_5m")
        .when(lag < 3_600_000, "lt_1h")
        .when(lag < 86_400_000, "lt_1d")
        .otherwise("ge_1d")
    )
    return events.groupBy("kind", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))


ARRIVAL_LAG_PROFILE_SQL = """
WITH e AS (
  SELECT 'impression' AS kind, impression_time AS t, arrival_time FROM (SELECT DISTINCT ON (seq) * FROM impression_events)
  UNION ALL
  SELECT 'click', click_time, arrival_time FROM (SELECT DISTINCT ON (seq) * FROM click_events))
SELECT kind, CASE WHEN arrival_time - t < 0 THEN 'future' WHEN arrival_time - t < 1000 THEN 'lt_1s'
                  WHEN arrival_time - t < 60000 THEN 'lt_1m' WHEN arrival_time - t < 300000 THEN 'lt_5m'
                  WHEN arrival_time - t < 3600000 THEN 'lt_1h' WHEN arrival_time - t < 86400000 THEN 'lt_1d'
                  ELSE 'ge_1d' END AS bucket, count(*) AS events
FROM e WHERE t IS NOT NULL AND t >= 0 GROUP BY ALL"""


def orphan_clicks_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of click arrival: accepted clicks and those whose request never has an impression."""
    keys = inputs.impressions(spark, data_dir).select("request_id").distinct().withColumn("_has", F.lit(True))
    clicks = inputs.clicks(spark, data_dir).select("request_id", "arrival_time").join(keys, "request_id", "left")
    agg = clicks.groupBy(utc_day("arrival_time").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count(F.when(F.col("_has").isNull(), 1)).alias("orphans")
    )
    return agg.withColumn("orphan_share", F.col("orphans") / F.col("clicks"))


ORPHAN_CLICKS_BY_DAY_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT CAST(to_timestamp(arrival_time // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS clicks,
       count(CASE WHEN request_id NOT IN (SELECT request_id FROM imp) THEN 1 END) AS orphans,
       count(CASE WHEN request_id NOT IN (SELECT request_id FROM imp) THEN 1 END) / count(*) AS orphan_share
FROM clk GROUP BY ALL"""
)


# ---------------------------------------------------------------- data quality


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct deliveries, redeliveries and re-sent events per event table."""

    def report(name: str, df: DataFrame) -> DataFrame:
        values = [c for c in df.columns if c not in ("seq", "arrival_time")]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("seq").alias("deliveries"),
            F.countDistinct(F.struct(*values)).alias("_tuples"),
            F.countDistinct("request_id").alias("requests"),
        ).select(
            "table_name",
            "rows",
            "deliveries",
            (F.col("rows") - F.col("deliveries")).alias("redelivered"),
            (F.col("deliveries") - F.col("_tuples")).alias("resent"),
            "requests",
        )

    return report("impression_events", tables.impression_events(spark, data_dir)).unionByName(
        report("click_events", tables.click_events(spark, data_dir))
    )


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT 'impression_events' AS table_name, count(*) AS rows, count(DISTINCT seq) AS deliveries,
       count(*) - count(DISTINCT seq) AS redelivered,
       count(DISTINCT seq) - (SELECT count(*) FROM (SELECT DISTINCT request_id, ad_id, ad_title, advertiser_cost,
                                                      app_id, app_title, impression_time FROM impression_events)) AS resent,
       count(DISTINCT request_id) AS requests
FROM impression_events
UNION ALL
SELECT 'click_events', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq),
       count(DISTINCT seq) - (SELECT count(*) FROM (SELECT DISTINCT request_id, click_time FROM click_events)),
       count(DISTINCT request_id)
FROM click_events"""


def multi_click_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with two or more accepted clicks."""
    agg = inputs.clicks(spark, data_dir).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("click_time").alias("distinct_times"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    )
    return agg.where(F.col("clicks") >= 2)


MULTI_CLICK_REQUESTS_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT request_id, count(*) AS clicks, count(DISTINCT click_time) AS distinct_times,
       min(click_time) AS first_click, max(click_time) AS last_click
FROM clk GROUP BY request_id HAVING count(*) >= 2"""
)


def impression_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose impression was re-sent with different content."""
    imps = inputs.impressions(spark, data_dir)
    order = F.struct("arrival_time", "seq", "advertiser_cost")
    agg = imps.groupBy("request_id").agg(
        F.countDistinct(F.struct(*IMPRESSION_PAYLOAD)).alias("versions"),
        F.min(order)["advertiser_cost"].alias("first_cost"),
        F.max(order)["advertiser_cost"].alias("last_cost"),
    )
    return agg.where(F.col("versions") >= 2)


IMPRESSION_CHANGES_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT request_id, count(DISTINCT (ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time)) AS versions,
       arg_min_null(advertiser_cost, (arrival_time, seq)) AS first_cost,
       arg_max_null(advertiser_cost, (arrival_time, seq)) AS last_cost
FROM imp GROUP BY request_id
HAVING count(DISTINCT (ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time)) >= 2"""
)


def ad_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads shown under two or more distinct title texts."""
    agg = inputs.impressions(spark, data_dir).groupBy("ad_id").agg(
        F.countDistinct("ad_title").alias("titles"), F.count(F.lit(1)).alias("impressions")
    )
    return agg.where(F.col("titles") >= 2)


AD_TITLE_VARIANTS_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT ad_id, count(DISTINCT ad_title) AS titles, count(*) AS impressions
FROM imp GROUP BY ad_id HAVING count(DISTINCT ad_title) >= 2"""
)


def cost_quality_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, impression costs that are missing, zero or negative."""
    cost = F.col("advertiser_cost")
    return inputs.impressions(spark, data_dir).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(cost.isNull(), 1)).alias("null_cost"),
        F.count(F.when(cost == 0.0, 1)).alias("zero_cost"),
        F.count(F.when(cost < 0.0, 1)).alias("negative_cost"),
    )


COST_QUALITY_BY_APP_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT app_id, count(*) AS impressions, count(CASE WHEN advertiser_cost IS NULL THEN 1 END) AS null_cost,
       count(CASE WHEN advertiser_cost = 0.0 THEN 1 END) AS zero_cost,
       count(CASE WHEN advertiser_cost < 0.0 THEN 1 END) AS negative_cost
FROM imp GROUP BY app_id"""
)


def hot_request_ids(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    """Request ids delivered at least ``min_rows`` times over both event tables."""
    imps = tables.impression_events(spark, data_dir).select("request_id", F.lit(1).alias("_i"), F.lit(0).alias("_c"))
    clicks = tables.click_events(spark, data_dir).select("request_id", F.lit(0).alias("_i"), F.lit(1).alias("_c"))
    agg = (
        imps.unionByName(clicks)
        .where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.sum("_i").cast("long").alias("impression_rows"), F.sum("_c").cast("long").alias("click_rows"))
    )
    agg = agg.withColumn("total_rows", F.col("impression_rows") + F.col("click_rows"))
    return agg.where(F.col("total_rows") >= min_rows)


HOT_REQUEST_IDS_SQL = """
SELECT request_id, sum(i)::BIGINT AS impression_rows, sum(c)::BIGINT AS click_rows, count(*) AS total_rows
FROM (SELECT request_id, 1 AS i, 0 AS c FROM impression_events UNION ALL SELECT request_id, 0, 1 FROM click_events)
WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) >= 20"""


# ---------------------------------------------------------------- sketches


def approx_distinct_requests_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests shown per app and UTC day of the impression, from theta sketches.

    A theta sketch with 2^13 nominal entries is exact up to that many
    distinct ids and has about 1% relative error above; sketches are
    mergeable, so partial aggregation bounds each task's memory.
    """
    imps = inputs.impressions(spark, data_dir)
    agg = imps.groupBy("app_id", utc_day("impression_time").alias("day")).agg(
        F.theta_sketch_agg("request_id", 13).alias("_sk")
    )
    return agg.select("app_id", "day", F.round(F.theta_sketch_estimate("_sk")).cast("long").alias("approx_requests"))


def approx_heavy_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids holding at least 0.1% of click deliveries, by Misra-Gries summaries."""
    clicks = tables.click_events(spark, data_dir).select("request_id")
    return heavy_hitters(clicks, "request_id", min_share=0.0005, k=4000)


# ---------------------------------------------------------------- store reconciliation


def stale_ads_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads whose impression columns differ from the stored impression of the same request."""
    index = tables.load(spark, data_dir, "ad_index")
    store = tables.load(spark, data_dir, "impression_store").select(
        "request_id", *[F.col(c).alias(f"_s_{c}") for c in IMPRESSION_PAYLOAD]
    )
    joined = index.join(store, "request_id", "inner")
    names = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in IMPRESSION_PAYLOAD])
    )
    return (
        joined.select(
            "request_id",
            F.col("advertiser_cost").alias("ad_cost"),
            F.col("_s_advertiser_cost").alias("store_cost"),
            F.array_sort(names).alias("differs"),
        ).where(F.size("differs") > 0)
    )


STALE_ADS_VS_STORE_SQL = """
SELECT * FROM (
  SELECT a.request_id, a.advertiser_cost AS ad_cost, s.advertiser_cost AS store_cost,
         list_sort(list_filter([
           CASE WHEN a.ad_id IS DISTINCT FROM s.ad_id THEN 'ad_id' END,
           CASE WHEN a.ad_title IS DISTINCT FROM s.ad_title THEN 'ad_title' END,
           CASE WHEN a.advertiser_cost IS DISTINCT FROM s.advertiser_cost THEN 'advertiser_cost' END,
           CASE WHEN a.app_id IS DISTINCT FROM s.app_id THEN 'app_id' END,
           CASE WHEN a.app_title IS DISTINCT FROM s.app_title THEN 'app_title' END,
           CASE WHEN a.impression_time IS DISTINCT FROM s.impression_time THEN 'impression_time' END],
           lambda x: x IS NOT NULL)) AS differs
  FROM ad_index a JOIN impression_store s ON s.request_id = a.request_id)
WHERE len(differs) > 0"""


# ---------------------------------------------------------------- streaming state sizing


def pending_backlog_by_hour(spark: SparkSession, data_dir: str, ttl_ms: int = CLICK_TTL_MS) -> DataFrame:
    """Clicks a live job holds while they wait for their impression, per UTC hour.

    A click waits from its arrival until its impression arrives (attributed
    or invalid after waiting) or until ``click_time + ttl`` (expired).  A
    click counts in every hour its wait overlaps; a wait is at most the TTL
    long, so each click spans one or two hours.
    """
    out = outcomes(spark, data_dir, ttl_ms=ttl_ms, keep_choice=True, impression_columns=["impression_time"])
    until = F.when(F.col("status") == "expired", F.col("click_time") + F.lit(ttl_ms)).otherwise(
        F.col("impression_arrival")
    )
    waits = out.where(F.col("waited")).select(
        "seq", "arrival_time", until.alias("_until"), F.col("status")
    ).where(F.col("_until") > F.col("arrival_time"))
    hours = F.transform(
        F.sequence(F.floor(F.col("arrival_time") / F.lit(HOUR_MS)), F.floor((F.col("_until") - F.lit(1)) / F.lit(HOUR_MS))),
        lambda h: (h * F.lit(HOUR_MS)).cast("long"),
    )
    per_hour = waits.select(
        F.explode(hours).alias("hour_start"),
        "status",
        (F.col("_until") - F.col("arrival_time")).alias("_wait"),
    )
    return per_hour.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("waiting_clicks"),
        F.count(F.when(F.col("status") == "expired", 1)).alias("expiring"),
        F.max("_wait").alias("max_wait_ms"),
    )


PENDING_BACKLOG_BY_HOUR_SQL = (
    outcomes_sql()
    + """,
w AS (SELECT seq, arrival_time, status,
             CASE WHEN status = 'expired' THEN click_time + 300000 ELSE impression_arrival END AS until
      FROM outcomes WHERE waited),
h AS (SELECT w.*, hs * 3600000 AS hour_start
      FROM w, range(arrival_time // 3600000, (until - 1) // 3600000 + 1) t(hs)
      WHERE until > arrival_time)
SELECT hour_start, count(*) AS waiting_clicks, count(CASE WHEN status = 'expired' THEN 1 END) AS expiring,
       max(until - arrival_time) AS max_wait_ms
FROM h GROUP BY hour_start"""
)


def invalid_share_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, clicks that found an impression and how many were dated before it.

    A high share points at device clocks or click injection in that app.
    ``waited`` counts the clicks that arrived before their impression.
    """
    matched = outcomes(spark, data_dir, impression_columns=["impression_time", "app_id"]).where(F.col("status").isin("attributed", "invalid"))
    agg = matched.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status") == "invalid", 1)).alias("invalid"),
        F.count(F.when(F.col("waited"), 1)).alias("waited"),
    )
    return agg.withColumn("invalid_share", F.col("invalid") / F.col("clicks"))


INVALID_SHARE_BY_APP_SQL = (
    outcomes_sql()
    + """
SELECT app_id, count(*) AS clicks, count(CASE WHEN status = 'invalid' THEN 1 END) AS invalid,
       count(CASE WHEN waited THEN 1 END) AS waited,
       count(CASE WHEN status = 'invalid' THEN 1 END) / count(*) AS invalid_share
FROM outcomes WHERE status IN ('attributed', 'invalid') GROUP BY app_id"""
)
