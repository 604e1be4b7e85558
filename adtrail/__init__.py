"""adtrail: ad click attribution on Spark.

Impressions (an ad shown in an app) and clicks (a tap on it) arrive as
separate, out-of-order, at-least-once event feeds joined by a request id.
This package validates and decodes those feeds, keeps a keyed impression
store, attributes every click to the impression that caused it (waiting a
bounded time for impressions that arrive after their click), maintains an
index of attributed ads, and reports on the result.  Every job is a Spark
DataFrame plan, shared between batch backfills and Structured Streaming.
"""

from adtrail.settings import CLICK_TTL_MS, MICRO_BATCH_MS

__all__ = ["CLICK_TTL_MS", "MICRO_BATCH_MS"]
