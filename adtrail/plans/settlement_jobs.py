"""Daily closing of the books: new ads are charged, and charges that later clicks changed are corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail import schemas
from adtrail.operators.attribution import attribute
from adtrail.operators.key_filter import may_match
from adtrail.plans import inputs
from adtrail.plans.inputs import outcomes_sql
from adtrail.schemas import IMPRESSION_PAYLOAD
from adtrail.session import run_dir
from adtrail.settings import CLICK_TTL_MS
from adtrail.sources.stores import BatchParts

DAY_MS = 86_400_000

BOOKING = T.StructType(
    [
        T.StructField("booked_on", T.DateType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("shown_on", T.DateType()),
        T.StructField("charges", T.LongType()),
        T.StructField("reversals", T.LongType()),
        T.StructField("charged", T.DoubleType()),
        T.StructField("reversed", T.DoubleType()),
    ]
)
CLICK = ["seq", "request_id", "click_time", "arrival_time"]
#: Clicks that a day's run resolved or left waiting.
CLICK_STATE = T.StructType([f for f in schemas.OUTCOME.fields if f.name != "waited"])


def _date(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(time / DAY_MS).cast("int"))


class SpendBooks:
    """Bookings day by day, in a folder that the next run continues from.

    A day's run writes two tables: ``clicks``, those attributed that day and those still
    waiting for their impression, and then ``bookings``, which commits the run.  Both are
    folders of the day's own, so earlier days never change.  A day that is closed is not
    closed again, and one that failed half way is written anew.
    """

    def __init__(self, spark: SparkSession, root: str, ttl_ms: int = CLICK_TTL_MS):
        self.ttl_ms = ttl_ms
        self.clicks = BatchParts(spark, f"{root}/clicks", CLICK_STATE)
        self.bookings = BatchParts(spark, f"{root}/bookings", BOOKING)

    def close(self, impressions: DataFrame, clicks: DataFrame, day: int) -> None:
        """Close ``day`` (days since 1970) over accepted events; days must be closed in order."""
        closed = self.bookings.batches()
        if day in closed:
            return
        if closed and closed[-1] > day:
            raise ValueError(f"day {day} comes before day {closed[-1]}, which is closed")
        end = (day + 1) * DAY_MS
        new = clicks.where(F.col("arrival_time") < end).select(*CLICK)
        if closed:
            waiting = self.clicks.read(only=closed[-1]).where("status = 'pending'").select(*CLICK)
            new = new.where(F.col("arrival_time") >= (closed[-1] + 1) * DAY_MS).unionByName(waiting)
        known = may_match(impressions.where(F.col("arrival_time") < end), new)
        found = attribute(known, new, ttl_ms=self.ttl_ms, now=end - 1)
        self.clicks.write(found.where("status IN ('attributed', 'pending')").select(*CLICK_STATE.fieldNames()), day)
        self.bookings.write(self._booked(closed, day), day)

    def _booked(self, closed: list[int], day: int) -> DataFrame:
        """What the day's attributed clicks change in the ads that earlier days charged."""
        today = self.clicks.read(only=day).where("status = 'attributed'").withColumn("new", F.lit(True))
        rows = today
        if closed:
            earlier = self.clicks.read(upto=closed[-1]).where("status = 'attributed'").withColumn("new", F.lit(False))
            rows = today.unionByName(may_match(earlier, today))  # ads without a click today come out unchanged
        # The ad of a request is its last attributed click.
        ad = F.struct(*IMPRESSION_PAYLOAD, "click_time")
        order = F.struct("arrival_time", "seq")
        changed = rows.groupBy("request_id").agg(
            F.max(F.struct(order, ad.alias("ad")))["ad"].alias("now"),
            F.max(F.when(~F.col("new"), F.struct(order, ad.alias("ad"))))["ad"].alias("before"),
        ).where(~F.col("now").eqNullSafe(F.col("before")))
        entries = F.filter(
            F.array(F.struct(F.lit(True).alias("charge"), F.col("now").alias("ad")), F.struct(F.lit(False).alias("charge"), F.col("before").alias("ad"))),
            lambda e: e["ad"].isNotNull(),
        )
        booked = changed.select(F.explode(entries).alias("entry")).select("entry.charge", "entry.ad.*")
        cost = F.coalesce("advertiser_cost", F.lit(0.0))
        spend = lambda kind: F.sum(F.when(kind, cost).otherwise(0.0))
        return booked.groupBy("app_id", _date(F.col("impression_time")).alias("shown_on")).agg(
            F.count_if("charge").alias("charges"), F.count_if(~F.col("charge")).alias("reversals"),
            spend(F.col("charge")).alias("charged"), spend(~F.col("charge")).alias("reversed"),
        ).select(F.date_from_unix_date(F.lit(day)).alias("booked_on"), *[f.name for f in BOOKING[1:]])


def settle_daily_spend(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Charges and reversals of every day on which an event arrived, by app and day shown.

    Continues the books under ``root``; by default it starts new ones in the shared work folder.
    """
    books = SpendBooks(spark, root or run_dir(spark, "spend_books"))
    impressions, clicks = inputs.impression_rows(spark, data_dir), inputs.click_rows(spark, data_dir)
    arrived = impressions.select("arrival_time").unionByName(clicks.select("arrival_time"))
    days = arrived.select(F.floor(F.col("arrival_time") / DAY_MS).cast("int").alias("day")).distinct().collect()
    closed = books.bookings.batches()
    for day in sorted(r.day for r in days if not closed or r.day > closed[-1]):
        books.close(impressions, clicks, day)
    return books.bookings.read()


SETTLE_DAILY_SPEND_SQL = (
    outcomes_sql()
    + f""",
final AS (SELECT *, greatest(arrival_time, impression_arrival) // {DAY_MS} AS day FROM outcomes WHERE status = 'attributed'),
-- Ads can only change on days on which a click of theirs was attributed.
kept AS (SELECT d.request_id, d.day, arg_max({{'app_id': f.app_id, 'impression_time': f.impression_time, 'cost': f.advertiser_cost,
                  'rest': [f.ad_id, f.ad_title, f.app_title], 'click_time': f.click_time}}, (f.arrival_time, f.seq)) AS ad
         FROM (SELECT DISTINCT request_id, day FROM final) d JOIN final f ON f.request_id = d.request_id AND f.day <= d.day
         GROUP BY ALL),
steps AS (SELECT *, lag(ad) OVER (PARTITION BY request_id ORDER BY day) AS old FROM kept),
entries AS (SELECT day, ad, true AS charge FROM steps WHERE ad IS DISTINCT FROM old
            UNION ALL SELECT day, old, false FROM steps WHERE ad IS DISTINCT FROM old AND old IS NOT NULL)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS booked_on, ad.app_id AS app_id,
       DATE '1970-01-01' + CAST(ad.impression_time // {DAY_MS} AS INTEGER) AS shown_on,
       count(*) FILTER (charge) AS charges, count(*) FILTER (NOT charge) AS reversals,
       coalesce(sum(coalesce(ad.cost, 0)) FILTER (charge), 0) AS charged,
       coalesce(sum(coalesce(ad.cost, 0)) FILTER (NOT charge), 0) AS reversed
FROM entries GROUP BY ALL"""
)
