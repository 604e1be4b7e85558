"""JSON bodies in and out, in the proto3 JSON mapping of the event messages.

Decoding is strict, the way a proto3 JSON parser is: the body must be one
JSON object; every key must be a field of the route's message (camelCase,
case-sensitive); string fields must be JSON strings; times must be whole
numbers in ``0..2^63-1``, given as numbers or as decimal strings (exponent
form allowed); the cost must be a number or a numeric string.  Missing and
null fields take their defaults ('', 0, 0.0).

All of it is built from Spark's JSON functions: ``try_parse_json`` gives a
variant whose per-field type (``schema_of_variant``) tells a string from a
number, and ``json_object_keys`` lists the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.schemas import WIRE_NAMES
from adtrail.settings import MAX_LONG

STRING_FIELDS = ["request_id", "ad_id", "ad_title", "app_id", "app_title"]
IMPRESSION_KEYS = ["request_id", "ad_id", "ad_title", "advertiser_cost", "app_id", "app_title", "impression_time"]
CLICK_KEYS = ["request_id", "click_time"]

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _wire(name: str) -> str:
    return WIRE_NAMES[name]


def _type_of(v: Column, name: str) -> Column:
    """Variant type name of a field: STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID (null) ...; null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{_wire(name)}", "variant"))


def _absent(t: Column) -> Column:
    return t.isNull() | (t == "VOID")


def _nothing_follows(body: Column) -> Column:
    """Whether a text that starts with a JSON object ends with it.

    Spark's parser stops after the first value.  Inner braces are rare, so most
    bodies are told by their shape.  The others are parsed again inside an array
    and as a member before another one: text after the object breaks at least one.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')))
    alone = listed.isNotNull() & F.coalesce(F.try_variant_get(member, "$.end", "int") == 1, F.lit(False))
    return F.when(body.rlike(r"^\s*\{[^{}]*\}\s*$"), F.lit(True)).otherwise(alone)


def decode_bodies(df: DataFrame, kind: str = "kind", body: str = "body", arrival: str = "arrival_time") -> DataFrame:
    """Add ``status`` and the typed event columns to rows of JSON bodies.

    status, the first that applies: malformed, unknown_field, bad_value,
    empty_key, future, accepted.  Typed columns are filled for accepted and
    future rows; impression columns stay null for clicks and ``click_time``
    for impressions.
    """
    # Of a repeated key the last value counts, as in most JSON parsers.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col(body))
    keys = F.json_object_keys(F.col(body))
    k = F.col(kind)
    allowed = F.when(k == "impression", F.array(*[F.lit(_wire(c)) for c in IMPRESSION_KEYS])).when(
        k == "click", F.array(*[F.lit(_wire(c)) for c in CLICK_KEYS])
    )
    staged = df.select(
        "*",
        v.alias("_v"),
        (v.isNotNull() & keys.isNotNull() & _nothing_follows(F.col(body))).alias("_object"),
        (F.size(F.array_except(keys, F.coalesce(allowed, F.array().cast("array<string>")))) > 0).alias("_unknown"),
    )
    vv = F.col("_v")
    is_imp = k == "impression"
    # Per-field variant types and parsed values as columns of their own, so
    # each is computed once per row and shared by every rule below.
    staged = staged.select(
        "*",
        *[_type_of(vv, name).alias(f"_t_{name}") for name in WIRE_NAMES],
        F.try_variant_get(vv, f"$.{_wire('impression_time')}", "decimal(38,18)").alias("_d_impression_time"),
        F.try_variant_get(vv, f"$.{_wire('click_time')}", "decimal(38,18)").alias("_d_click_time"),
        F.try_variant_get(vv, f"$.{_wire('advertiser_cost')}", "double").alias("_cost"),
        F.try_variant_get(vv, f"$.{_wire('advertiser_cost')}", "string").alias("_cost_text"),
        *[F.coalesce(F.try_variant_get(vv, f"$.{_wire(n)}", "string"), F.lit("")).alias(f"_s_{n}") for n in STRING_FIELDS],
    )
    types = {name: F.col(f"_t_{name}") for name in WIRE_NAMES}

    strings_ok = F.lit(True)
    for name in STRING_FIELDS:
        t = types[name]
        strings_ok = strings_ok & (_absent(t) | (t == "STRING"))

    def whole_time(name: str) -> tuple[Column, Column]:
        t = types[name]
        d = F.col(f"_d_{name}")
        numeric = (t == "STRING") | t.rlike(_NUMERIC)
        ok = _absent(t) | (
            numeric
            & d.isNotNull()
            & (d == F.floor(d))
            & (d >= 0)
            & (d <= F.lit(str(MAX_LONG)).cast("decimal(38,18)"))
        )
        value = F.when(_absent(t), F.lit(0).cast("long")).otherwise(F.when(ok, d.cast("long")))
        return ok, value

    imp_time_ok, imp_time = whole_time("impression_time")
    click_time_ok, click_time = whole_time("click_time")
    cost_t = types["advertiser_cost"]
    cost = F.col("_cost")
    # A cast would also take Java's forms, as in 1.5d or 0x1p3.
    decimal = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    number_text = (cost_t == "STRING") & F.coalesce(F.col("_cost_text"), F.lit("")).rlike(decimal)
    cost_ok = _absent(cost_t) | ((cost_t.rlike(_NUMERIC) | number_text) & cost.isNotNull())

    values_ok = strings_ok & F.when(is_imp, imp_time_ok & cost_ok).otherwise(click_time_ok)
    request_id = F.col("_s_request_id")
    staged = staged.select(
        "*",
        values_ok.alias("_values_ok"),
        F.when(is_imp, imp_time).otherwise(click_time).alias("_event_time"),
    )

    status = (
        F.when(~F.col("_object"), F.lit("malformed"))
        .when(F.col("_unknown"), F.lit("unknown_field"))
        .when(~F.col("_values_ok"), F.lit("bad_value"))
        .when(request_id == "", F.lit("empty_key"))
        .when(F.col("_event_time") > F.col(arrival), F.lit("future"))
        .otherwise(F.lit("accepted"))
    )
    staged = staged.withColumn("status", status)
    typed = F.col("status").isin("accepted", "future")

    out = {
        "request_id": F.when(typed, request_id),
        "ad_id": F.when(typed & is_imp, F.col("_s_ad_id")),
        "ad_title": F.when(typed & is_imp, F.col("_s_ad_title")),
        "advertiser_cost": F.when(typed & is_imp, F.when(_absent(cost_t), F.lit(0.0)).otherwise(cost)),
        "app_id": F.when(typed & is_imp, F.col("_s_app_id")),
        "app_title": F.when(typed & is_imp, F.col("_s_app_title")),
        "impression_time": F.when(typed & is_imp, F.col("_event_time")),
        "click_time": F.when(typed & ~is_imp, F.col("_event_time")),
    }
    return staged.select(*df.columns, "status", *[c.alias(n) for n, c in out.items()])


def proto3_json(fields: list[str], time_fields: tuple[str, ...] = ("impression_time", "click_time")) -> Column:
    """proto3 JSON text of the named columns: camelCase keys, defaults omitted.

    64-bit times are written as quoted decimal strings, as proto3 JSON does
    for 64-bit integers; ``to_json`` drops null fields, which is how default
    values are left out.
    """
    parts = []
    for name in fields:
        c = F.col(name)
        if name in time_fields:
            parts.append(F.when(c != 0, c.cast("string")).alias(_wire(name)))
        elif name == "advertiser_cost":
            parts.append(F.when(c != 0.0, c).alias(_wire(name)))
        else:
            parts.append(F.when(c != "", c).alias(_wire(name)))
    return F.to_json(F.struct(*parts))

