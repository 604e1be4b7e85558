"""Readers for the event and store tables.

Every reader applies an explicit schema (never inference) and returns the
plain scan, so Catalyst can prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail import schemas
from adtrail.session import table_path

_SCHEMAS = {
    "impression_events": schemas.IMPRESSION_EVENT,
    "click_events": schemas.CLICK_EVENT,
    "pending_clicks": schemas.CLICK_EVENT,
    "impression_store": schemas.IMPRESSION_STORE,
    "ad_index": schemas.AD_INDEX,
    "request_log": schemas.REQUEST_LOG,
    "topic_records": schemas.TOPIC_RECORD,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables from a Parquet path with its schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder holding ``<name>.parquet``."""
    return read_table(spark, table_path(data_dir, name), name)


def impression_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "impression_events")


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "click_events")
