"""Jobs that read and write the keyed stores: impression store, ad index, pending clicks.

Outputs are written as new versions under the session's shared work folder
(see ``adtrail.sources.stores``); each job returns the table it wrote, read
back from storage, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators.asof import nearest_impressions
from adtrail.operators.attribution import ads_from_outcomes, attribute, store_as_impressions
from adtrail.operators.stores import index_changes, merge_ads, upsert_impressions
from adtrail.plans import inputs
from adtrail.plans.inputs import ACCEPTED_EVENTS_SQL
from adtrail.schemas import AD_COLUMNS, IMPRESSION_COLUMNS, OUTCOME_COLUMNS
from adtrail.session import run_dir
from adtrail.settings import CLICK_TTL_MS, MICRO_BATCH_MS
from adtrail.sources import tables
from adtrail.sources.stores import VersionedTable


def upsert_impression_store(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply new impression deliveries to the stored impressions; write the store as a new version."""
    store = tables.load(spark, data_dir, "impression_store")
    merged = upsert_impressions(store, inputs.impressions(spark, data_dir))
    target = VersionedTable(spark, out_root or run_dir(spark, "impression_store"), schemas.IMPRESSION_STORE)
    version = target.write(merged.select(*IMPRESSION_COLUMNS))
    return target.read(version)


UPSERT_IMPRESSION_STORE_SQL = (
    ACCEPTED_EVENTS_SQL
    + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY arrival_time DESC, seq DESC) rn
                        FROM imp) WHERE rn = 1)
SELECT request_id, coalesce(ad_id, '') AS ad_id, coalesce(ad_title, '') AS ad_title,
       coalesce(advertiser_cost, 0.0) AS advertiser_cost, coalesce(app_id, '') AS app_id,
       coalesce(app_title, '') AS app_title, impression_time
FROM last
UNION ALL
SELECT * FROM impression_store s WHERE s.request_id NOT IN (SELECT request_id FROM last)"""
)


def _new_ads_over_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads from new events, with stored impressions arriving before every event."""
    imps = inputs.impression_rows(spark, data_dir).select("seq", *IMPRESSION_COLUMNS, "arrival_time")
    imps = store_as_impressions(tables.load(spark, data_dir, "impression_store")).unionByName(imps)
    return ads_from_outcomes(attribute(imps, inputs.click_rows(spark, data_dir)))


def merge_ad_index(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Upsert ads attributed from new events into the ad index; write it as a new version."""
    merged = merge_ads(tables.load(spark, data_dir, "ad_index"), _new_ads_over_store(spark, data_dir))
    target = VersionedTable(spark, out_root or run_dir(spark, "ad_index"), schemas.AD_INDEX)
    version = target.write(merged.select(*AD_COLUMNS))
    return target.read(version)


def ad_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of the ad index merge: inserted, updated or unchanged per request id."""
    return index_changes(tables.load(spark, data_dir, "ad_index"), _new_ads_over_store(spark, data_dir))


# Outcomes over the store, which ranks before every event.
OUTCOMES_OVER_STORE_SQL = (
    ACCEPTED_EVENTS_SQL.replace(
        "WITH imp AS (",
        "WITH imp0 AS (",
    )
    + """,
imp AS (SELECT seq, request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, arrival_time
        FROM imp0
        UNION ALL
        SELECT -4611686018427387904, request_id, ad_id, ad_title, advertiser_cost, app_id, app_title,
               impression_time, -4611686018427387904 FROM impression_store),
before AS (
  SELECT c.seq AS cseq, i.*, row_number() OVER (PARTITION BY c.seq ORDER BY i.arrival_time DESC, i.seq DESC) AS rn
  FROM clk c JOIN imp i ON i.request_id = c.request_id AND i.arrival_time <= c.arrival_time),
after AS (
  SELECT c.seq AS cseq, i.*, row_number() OVER (PARTITION BY c.seq ORDER BY i.arrival_time ASC, i.seq DESC) AS rn
  FROM clk c JOIN imp i ON i.request_id = c.request_id AND i.arrival_time > c.arrival_time
   AND i.arrival_time < c.click_time + 300000),
outcomes AS (
  SELECT c.seq, c.request_id, c.click_time, c.arrival_time,
         CASE WHEN b.cseq IS NOT NULL THEN b.ad_id ELSE a.ad_id END AS ad_id,
         CASE WHEN b.cseq IS NOT NULL THEN b.ad_title ELSE a.ad_title END AS ad_title,
         CASE WHEN b.cseq IS NOT NULL THEN b.advertiser_cost ELSE a.advertiser_cost END AS advertiser_cost,
         CASE WHEN b.cseq IS NOT NULL THEN b.app_id ELSE a.app_id END AS app_id,
         CASE WHEN b.cseq IS NOT NULL THEN b.app_title ELSE a.app_title END AS app_title,
         CASE WHEN b.cseq IS NOT NULL THEN b.impression_time ELSE a.impression_time END AS impression_time,
         b.cseq IS NOT NULL OR a.cseq IS NOT NULL AS found
  FROM clk c LEFT JOIN before b ON b.cseq = c.seq AND b.rn = 1 LEFT JOIN after a ON a.cseq = c.seq AND a.rn = 1)"""
)

# Test SQL shared by the two merge statements.
_MERGE_SQL = (
    OUTCOMES_OVER_STORE_SQL
    + """,
new_ads AS (
  SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, click_time
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY arrival_time DESC, seq DESC) AS rn
        FROM outcomes WHERE found AND click_time >= impression_time) WHERE rn = 1),
merged AS (
  SELECT * FROM new_ads
  UNION ALL
  SELECT * FROM ad_index WHERE request_id NOT IN (SELECT request_id FROM new_ads))"""
)

MERGE_AD_INDEX_SQL = _MERGE_SQL + "\nSELECT * FROM merged"

AD_INDEX_CHANGES_SQL = (
    _MERGE_SQL
    + """
SELECT coalesce(n.request_id, o.request_id) AS request_id,
       CASE WHEN o.request_id IS NULL THEN 'inserted'
            WHEN (n.ad_id, n.ad_title, n.advertiser_cost, n.app_id, n.app_title, n.impression_time, n.click_time)
                 IS NOT DISTINCT FROM
                 (o.ad_id, o.ad_title, o.advertiser_cost, o.app_id, o.app_title, o.impression_time, o.click_time)
            THEN 'unchanged' ELSE 'updated' END AS change,
       o.click_time AS old_click_time, n.click_time AS new_click_time
FROM merged n FULL OUTER JOIN ad_index o ON o.request_id = n.request_id"""
)


def resume_after_stop(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Resolve the clicks left pending by the last run together with new events.

    Returns one outcome per click, pending or new.  Also writes the clicks
    still pending at the end of the input (as of its last arrival) as the next
    pending-click table, and the ad index updated from the attributed
    outcomes.
    """
    root = out_root or run_dir(spark, "resume")
    pending = inputs.clicks_from(tables.load(spark, data_dir, "pending_clicks")).withColumn("from_pending", F.lit(True))
    new = inputs.click_rows(spark, data_dir).withColumn("from_pending", F.lit(False))
    clicks = pending.unionByName(new)
    imps = inputs.impression_rows(spark, data_dir).select("seq", *IMPRESSION_COLUMNS, "arrival_time")
    imps = store_as_impressions(tables.load(spark, data_dir, "impression_store")).unionByName(imps)
    outcome_table = VersionedTable(spark, f"{root}/outcomes")
    version = outcome_table.write(attribute(imps, clicks, keep_choice=True))
    result = outcome_table.read(version)

    # Clicks still waiting at the end: unresolved and their TTL not yet over
    # at the last arrival seen.
    last_arrival = (
        tables.impression_events(spark, data_dir)
        .select("arrival_time")
        .unionByName(tables.click_events(spark, data_dir).select("arrival_time"))
        .unionByName(tables.load(spark, data_dir, "pending_clicks").select("arrival_time"))
        .agg(F.max("arrival_time"))
        .scalar()
    )
    still = result.where(
        (F.col("status") == "expired")
        & F.col("next_arrival").isNull()
        & (F.col("click_time") > last_arrival - F.lit(CLICK_TTL_MS))
    )
    VersionedTable(spark, f"{root}/pending_clicks", schemas.CLICK_EVENT).write(
        still.select("seq", "request_id", "click_time", "arrival_time")
    )
    VersionedTable(spark, f"{root}/ad_index", schemas.AD_INDEX).write(
        merge_ads(tables.load(spark, data_dir, "ad_index"), ads_from_outcomes(result)).select(*AD_COLUMNS)
    )
    return result.select(*OUTCOME_COLUMNS, "from_pending")


def microbatch_attribution_replay(spark: SparkSession, data_dir: str, batch_ms: int = MICRO_BATCH_MS) -> DataFrame:
    """The retry loop replayed batch by batch, in closed form.

    Batch ``b`` covers arrivals in ``[b*batch_ms, (b+1)*batch_ms)``.  Each
    batch first applies its impressions to the store, then looks up its own
    clicks and those retried from the batch before.  A click first looked up
    in batch ``b0`` is found in the first batch whose store holds an
    impression of its request, ``bf = max(b0, batch of the first impression
    to arrive)``; it is retried while ``click_time + ttl > (b+1)*batch_ms``,
    so it expires in batch ``be = max(b0, ceil((click_time + ttl) /
    batch_ms) - 1)``.  It resolves in ``bf`` if ``bf <= be``, else expires in
    ``be``.  The stored impression used is the store's row at the end of
    ``bf``: the last impression arriving before ``(bf+1)*batch_ms``, found by
    a second as-of lookup at that time.  No batch loop runs, so the job costs
    the same whatever the number of batches.
    """
    imps = inputs.impression_rows(spark, data_dir).select("seq", *IMPRESSION_COLUMNS, "arrival_time")
    clicks = inputs.click_rows(spark, data_dir).select("seq", "request_id", "click_time", "arrival_time")
    first = nearest_impressions(imps, clicks, ["impression_time"])
    b0 = F.floor(F.col("arrival_time") / F.lit(batch_ms))
    bf = F.when(F.col("_before").isNotNull(), b0).otherwise(F.floor(F.col("_after")["arrival_time"] / F.lit(batch_ms)))
    be = F.greatest(b0, F.expr(f"(click_time + {CLICK_TTL_MS} + {batch_ms - 1}) div {batch_ms}") - F.lit(1))
    planned = first.select(
        "seq",
        "request_id",
        "click_time",
        b0.cast("long").alias("_b0"),
        bf.cast("long").alias("_bf"),
        be.cast("long").alias("_be"),
    )
    planned = planned.withColumn("_found", F.col("_bf").isNotNull() & (F.col("_bf") <= F.col("_be")))
    planned = planned.withColumn(
        "resolved_batch", F.when(F.col("_found"), F.col("_bf")).otherwise(F.col("_be"))
    )
    # Second lookup: the store as it stands at the end of the resolving batch.
    lookup = planned.where(F.col("_found")).select(
        "seq", "request_id", ((F.col("resolved_batch") + 1) * F.lit(batch_ms) - 1).alias("arrival_time")
    )
    stored = nearest_impressions(imps, lookup, ["impression_time"]).select(
        "seq", F.col("_before")["impression_time"].alias("impression_time")
    )
    result = planned.join(stored, "seq", "left")
    status = (
        F.when(~F.col("_found"), F.lit("expired"))
        .when(F.col("click_time") < F.col("impression_time"), F.lit("invalid"))
        .otherwise(F.lit("attributed"))
    )
    return result.select(
        "seq",
        "request_id",
        status.alias("status"),
        "resolved_batch",
        (F.col("resolved_batch") - F.col("_b0") + 1).cast("int").alias("lookups"),
        F.when(F.col("_found"), F.col("impression_time")).alias("impression_time"),
    )


# Clicks (pending and new) with their nearest impressions before and after, for the test SQL of runs that continue.
CONTINUED_SQL = (
    ACCEPTED_EVENTS_SQL.replace("WITH imp AS (", "WITH imp0 AS (").replace("), clk AS (", "), clk0 AS (")
    + """,
imp AS (SELECT seq, request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, arrival_time
        FROM imp0
        UNION ALL
        SELECT -4611686018427387904, request_id, ad_id, ad_title, advertiser_cost, app_id, app_title,
               impression_time, -4611686018427387904 FROM impression_store),
clk AS (SELECT seq, request_id, click_time, arrival_time, false AS from_pending FROM clk0
        UNION ALL
        SELECT seq, request_id, click_time, arrival_time, true FROM (SELECT DISTINCT ON (seq) * FROM pending_clicks
        WHERE request_id IS NOT NULL AND request_id <> '' AND click_time >= 0 AND click_time <= arrival_time)),
before AS (
  SELECT c.seq AS cseq, c.from_pending AS cp, i.*, row_number() OVER (
           PARTITION BY c.seq, c.from_pending ORDER BY i.arrival_time DESC, i.seq DESC) AS rn
  FROM clk c JOIN imp i ON i.request_id = c.request_id AND i.arrival_time <= c.arrival_time),
after AS (
  SELECT c.seq AS cseq, c.from_pending AS cp, i.*, row_number() OVER (
           PARTITION BY c.seq, c.from_pending ORDER BY i.arrival_time ASC, i.seq DESC) AS rn
  FROM clk c JOIN imp i ON i.request_id = c.request_id AND i.arrival_time > c.arrival_time
   AND i.arrival_time < c.click_time + 300000)"""
)

RESUME_AFTER_STOP_SQL = (
    CONTINUED_SQL
    + """
SELECT c.seq, c.request_id, c.click_time, c.arrival_time,
       CASE WHEN b.cseq IS NOT NULL THEN b.ad_id ELSE a.ad_id END AS ad_id,
       CASE WHEN b.cseq IS NOT NULL THEN b.ad_title ELSE a.ad_title END AS ad_title,
       CASE WHEN b.cseq IS NOT NULL THEN b.advertiser_cost ELSE a.advertiser_cost END AS advertiser_cost,
       CASE WHEN b.cseq IS NOT NULL THEN b.app_id ELSE a.app_id END AS app_id,
       CASE WHEN b.cseq IS NOT NULL THEN b.app_title ELSE a.app_title END AS app_title,
       CASE WHEN b.cseq IS NOT NULL THEN b.impression_time ELSE a.impression_time END AS impression_time,
       CASE WHEN b.cseq IS NULL AND a.cseq IS NULL THEN 'expired'
            WHEN c.click_time < (CASE WHEN b.cseq IS NOT NULL THEN b.impression_time ELSE a.impression_time END)
            THEN 'invalid' ELSE 'attributed' END AS status,
       b.cseq IS NULL AS waited,
       c.from_pending
FROM clk c
LEFT JOIN before b ON b.cseq = c.seq AND b.cp = c.from_pending AND b.rn = 1
LEFT JOIN after a ON a.cseq = c.seq AND a.cp = c.from_pending AND a.rn = 1"""
)
