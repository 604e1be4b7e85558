"""The books add up to the ad index of each day, and closing a day again changes nothing."""

from __future__ import annotations

import pytest

from adtrail.plans.settlement_jobs import SpendBooks
from adtrail.schemas import CLICK_EVENT, IMPRESSION_EVENT

DAY = 86_400_000
MINUTE = 60_000


def _impressions(spark, rows):
    """Rows of (seq, request id, app, cost, shown at, arrived at)."""
    values = [(s, r, "ad", "title", cost, app, "app", shown, arrived) for s, r, app, cost, shown, arrived in rows]
    return spark.createDataFrame(values, IMPRESSION_EVENT)


def _booked(books):
    return sorted(
        ((r.booked_on.day, r.app_id, r.shown_on.day, r.charges, r.reversals, r.charged, r.reversed) for r in books.bookings.read().collect()),
        key=repr,
    )


def test_later_clicks_correct_earlier_charges(spark, tmp_path):
    impressions = _impressions(
        spark,
        [
            (1, "a", "x", 2.0, 10, 10),
            (2, "a", "y", 3.0, DAY + 5, DAY + 5),  # sent again for another app
            (3, "b", None, None, 20, 20),
            (4, "late", "x", 1.5, DAY - MINUTE, DAY + MINUTE),  # its click waits over midnight
            (5, "same", "x", -1.0, 30, 30),
        ],
    )
    clicks = spark.createDataFrame(
        [
            (1, "a", 50, 50),
            (2, "a", DAY + 50, DAY + 50),
            (3, "b", 60, 60),
            (4, "late", DAY - 10, DAY - 5),
            (5, "same", 70, 70),
            (6, "same", 70, 2 * DAY + 1),  # delivered anew under another number: the ad stays as it is
        ],
        CLICK_EVENT,
    )
    books = SpendBooks(spark, str(tmp_path))
    first = [(1, "x", 1, 2, 0, 1.0, 0.0), (1, None, 1, 1, 0, 0.0, 0.0)]
    second = [(2, "x", 1, 1, 1, 1.5, 2.0), (2, "y", 2, 1, 0, 3.0, 0.0)]
    books.close(impressions, clicks, 0)
    assert _booked(books) == sorted(first, key=repr)
    for day in (1, 1, 2, 0):
        books.close(impressions, clicks, day)
        assert _booked(books) == sorted(first + second, key=repr)


def test_days_are_closed_in_order(spark, tmp_path):
    nothing = spark.createDataFrame([], IMPRESSION_EVENT), spark.createDataFrame([], CLICK_EVENT)
    books = SpendBooks(spark, str(tmp_path))
    books.close(*nothing, 5)
    with pytest.raises(ValueError):
        books.close(*nothing, 4)
