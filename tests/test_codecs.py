"""JSON and protobuf codecs.

The request bodies, events and byte strings below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import struct

import pytest
from pyspark.sql import functions as F
from adtrail.functions.json_codec import decode_bodies, proto3_json
from adtrail.schemas import IMPRESSION_COLUMNS

# Field 1: text of one byte; field 2: the varint of 300.
CLICK_BYTES = "0a016210ac02"

IMPRESSION_ROW = ("r1", "ad7", "winter boots", 0.25, "app3", "trail maps", 1700000000000)
IMPRESSION_SCHEMA = (
    "request_id string, ad_id string, ad_title string, advertiser_cost double, app_id string, "
    "app_title string, impression_time long"
)


DECODE_CASES = [
    ('{"requestId":"a","clickTime":1500}', "accepted", 1500),
    ('{"requestId":"a","clickTime":"1500"}', "accepted", 1500),
    ('{"requestId":"a","clickTime":1e3}', "accepted", 1000),
    ('{"requestId":"a","clickTime":2000}', "accepted", 2000),
    ('{"requestId":"a"}', "accepted", 0),
    ('{"requestId":"a","clickTime":2001}', "future", 2001),
    ("{}", "empty_key", None),
    ('{"requestId":"a","extra":1}', "unknown_field", None),
    ('{"requestId":"a","clickTime":-1}', "bad_value", None),
    ('{"requestId":"a","clickTime":1.5}', "bad_value", None),
    ('{"requestId":"a","clickTime":"18446744073709551615"}', "bad_value", None),
    ('{"requestId":', "malformed", None),
    ("[1]", "malformed", None),
    ("null", "malformed", None),
    ("", "malformed", None),
    ('{"requestId":5}', "bad_value", None),
    ('{"requestId":null,"clickTime":5}', "empty_key", None),
    ('{"request_id":"a"}', "unknown_field", None),
    ('{"requestId":"a"} trailing', "malformed", None),
    ('  {"requestId":"a","clickTime":7}\n', "accepted", 7),
]


def test_click_body_decoding(spark):
    rows = [(i, 2000, "click", body) for i, (body, _, _) in enumerate(DECODE_CASES)]
    df = spark.createDataFrame(rows, "seq long, arrival_time long, kind string, body string")
    got = {r.seq: (r.status, r.click_time) for r in decode_bodies(df).collect()}
    for i, (body, status, time) in enumerate(DECODE_CASES):
        assert got[i] == (status, time), body


def test_impression_body_rules(spark):
    bodies = [
        '{"requestId":"a","advertiserCost":"0.5","impressionTime":"1e3"}',
        '{"requestId":"a","advertiserCost":"n/a"}',
        '{"requestId":"a","adTitle":null}',
        '{"requestId":"a","clickTime":1}',
        '{"requestId":"a","adId":7}',
    ]
    df = spark.createDataFrame([(i, 5000, "impression", b) for i, b in enumerate(bodies)], "seq long, arrival_time long, kind string, body string")
    got = {r.seq: r for r in decode_bodies(df).collect()}
    assert (got[0].status, got[0].advertiser_cost, got[0].impression_time) == ("accepted", 0.5, 1000)
    assert got[1].status == "bad_value"
    assert (got[2].status, got[2].ad_title) == ("accepted", "")
    assert got[3].status == "unknown_field"
    assert got[4].status == "bad_value"


def test_proto3_json_export_decodes_back(spark):
    df = spark.createDataFrame([IMPRESSION_ROW, ("2", "", None, 0.0, "x", "", 5)], IMPRESSION_SCHEMA)
    bodies = df.select(F.lit(1).cast("long").alias("seq"), F.lit(2**62).cast("long").alias("arrival_time"),
                       F.lit("impression").alias("kind"), proto3_json(IMPRESSION_COLUMNS).alias("body"), "request_id")
    back = {r.request_id: r for r in decode_bodies(bodies).collect()}
    assert back["r1"].status == "accepted" and back["r1"].impression_time == 1700000000000
    assert back["r1"].advertiser_cost == 0.25 and back["r1"].ad_title == "winter boots"
    assert back["2"].status == "accepted" and back["2"].ad_id == "" and back["2"].impression_time == 5


def test_wire_name_mapping_round_trip(spark):
    from adtrail.schemas import from_wire_names, to_wire_names

    df = spark.createDataFrame([IMPRESSION_ROW], IMPRESSION_SCHEMA)
    wire = to_wire_names(df)
    assert wire.columns == ["requestId", "adId", "adTitle", "advertiserCost", "appId", "appTitle", "impressionTime"]
    assert from_wire_names(wire).columns == df.columns
