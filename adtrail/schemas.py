"""Record schemas and column lists.

The three wire records (Impression, Click, Ad) are flat; every delivered row
also carries ``arrival_time`` (when it was received) and ``seq`` (delivery
position, the tie-breaker for equal arrival times).
"""

from pyspark.sql import types as T

# Impression payload columns, in wire-field order (field numbers 1-7).
IMPRESSION_COLUMNS = [
    "request_id",
    "ad_id",
    "ad_title",
    "advertiser_cost",
    "app_id",
    "app_title",
    "impression_time",
]
# Impression columns other than the key.
IMPRESSION_PAYLOAD = IMPRESSION_COLUMNS[1:]

CLICK_COLUMNS = ["request_id", "click_time"]

# An attributed ad: the impression columns followed by the click time.
AD_COLUMNS = IMPRESSION_COLUMNS + ["click_time"]

# Wire (camelCase) name of every column.
WIRE_NAMES = {
    "request_id": "requestId",
    "ad_id": "adId",
    "ad_title": "adTitle",
    "advertiser_cost": "advertiserCost",
    "app_id": "appId",
    "app_title": "appTitle",
    "impression_time": "impressionTime",
    "click_time": "clickTime",
}


def to_wire_names(df):
    """Rename snake_case columns to their camelCase wire names (others unchanged)."""
    return df.withColumnsRenamed({c: WIRE_NAMES[c] for c in df.columns if c in WIRE_NAMES})


def from_wire_names(df):
    """Rename camelCase wire columns back to snake_case (others unchanged)."""
    back = {v: k for k, v in WIRE_NAMES.items()}
    return df.withColumnsRenamed({c: back[c] for c in df.columns if c in back})


IMPRESSION_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("ad_title", T.StringType()),
        T.StructField("advertiser_cost", T.DoubleType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("app_title", T.StringType()),
        T.StructField("impression_time", T.LongType()),
        T.StructField("arrival_time", T.LongType()),
    ]
)

CLICK_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("click_time", T.LongType()),
        T.StructField("arrival_time", T.LongType()),
    ]
)

IMPRESSION_STORE = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("ad_title", T.StringType()),
        T.StructField("advertiser_cost", T.DoubleType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("app_title", T.StringType()),
        T.StructField("impression_time", T.LongType()),
    ]
)

AD_INDEX = T.StructType(IMPRESSION_STORE.fields + [T.StructField("click_time", T.LongType())])

REQUEST_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_time", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# One outcome per click: the click, the impression chosen for it (null when
# none), the outcome status and whether the click had to wait.
OUTCOME = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("click_time", T.LongType()),
        T.StructField("arrival_time", T.LongType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("ad_title", T.StringType()),
        T.StructField("advertiser_cost", T.DoubleType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("app_title", T.StringType()),
        T.StructField("impression_time", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("waited", T.BooleanType()),
    ]
)
OUTCOME_COLUMNS = [f.name for f in OUTCOME.fields]

# Decoded record of either kind; the columns of the other kind stay null.
DECODED_EVENT_COLUMNS = [
    "request_id",
    "ad_id",
    "ad_title",
    "advertiser_cost",
    "app_id",
    "app_title",
    "impression_time",
    "click_time",
]
