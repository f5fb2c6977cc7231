"""Visitors, weekly contacts, daily snapshots and payouts: reference SQL and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpulse.plans import contacts, payouts, visitors


def test_visit_before_sign_up_dates_the_user(spark):
    def event(ref, user, device, anonymous, day, what="Page Viewed"):
        return ref, user, device, anonymous, dt.datetime(2024, 5, day, 9), dt.date(2024, 5, day), what

    events = spark.createDataFrame(
        [
            event("e1", None, "d1", None, 1),
            event("e2", "u1", "d1", "a1", 4, visitors.SIGN_UP_STARTED),
            event("e2", "u1", "d1", "a1", 4, visitors.SIGN_UP_STARTED),  # delivered twice
            event("e3", "u2", "d1", "a2", 6),  # the device stays with its first user
            event("e4", None, None, "a2", 2),
            event("e5", None, "d9", None, 3),
            event("e6", None, None, None, 1),
        ],
        "event_ref string, user_ref string, device_id string, anonymous_ref string, event_ts timestamp_ntz, event_date date, description string",
    )
    got = {(r.id_type, r.visitor_ref): (r.event_ref, r.started_date) for r in visitors.visitors(events).collect()}
    assert got == {
        ("user", "u1"): ("e1", dt.date(2024, 5, 4)),
        ("user", "u2"): ("e4", None),
        ("device", "d9"): ("e5", None),
    }
