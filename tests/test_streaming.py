"""Streaming jobs on made-up file drops: dedup across drops, restarts, and the
stream alert agreeing with the batch alert."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from bankpulse.plans.risk import card_testing_alert
from bankpulse.streaming import card_alert, events

T0 = dt.datetime(2024, 6, 1, 12, 0)


def _event(ref, hours, late_hours=0, user=None, device=None, anon="anon-1"):
    ts = T0 + dt.timedelta(hours=hours)
    return (ref, user, device, anon, ts, ts + dt.timedelta(hours=late_hours), ts.date(), "login", "Login",
            "Login Succeeded", "ios", None, None, '{"a": 1}')


def _drop(spark, rows, path):
    spark.createDataFrame(rows, events.CLIENT_EVENT_SCHEMA).write.mode("overwrite").parquet(path)


def test_ingest_drops_repeats_and_survives_restart(spark, scratch_dir):
    src = f"{scratch_dir}/events"
    # Made-up deliveries: e2 repeated in a later drop, e3 arrives 90 hours late.
    _drop(spark, [_event("e1", 0, user="u1"), _event("e2", 1, device="d2")], f"{src}/drop_0")
    _drop(spark, [_event("e2", 1, device="d2"), _event("e4", 80)], f"{src}/drop_1")
    _drop(spark, [_event("e3", 0, late_hours=90, user="u3"), _event("e5", 95)], f"{src}/drop_2")
    table, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    out = events.ingest_client_events(spark, f"{src}/*/*.parquet", table, ckpt)
    rows = {r.event_ref: r for r in out.collect()}
    assert sorted(rows) == ["e1", "e2", "e3", "e4", "e5"]
    assert rows["e1"].identity == "u1" and rows["e2"].identity == "d2" and rows["e4"].identity == "anon-1"

    again = events.ingest_client_events(spark, f"{src}/*/*.parquet", table, ckpt)
    assert again.count() == 5

    _drop(spark, [_event("e5", 95), _event("e6", 96)], f"{src}/drop_3")
    after = events.ingest_client_events(spark, f"{src}/*/*.parquet", table, ckpt)
    assert sorted(r.event_ref for r in after.collect()) == ["e1", "e2", "e3", "e4", "e5", "e6"]


def test_ingest_keeps_events_of_one_delivery_in_any_order(spark, scratch_dir):
    src = f"{scratch_dir}/events"
    # Made-up delivery in two files; the later file holds events weeks older than those of the first.
    for rows in ([_event("late", 900)], [_event("early", 0), _event("middle", 500)]):
        spark.createDataFrame(rows, events.CLIENT_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/drop_0")
    out = events.ingest_client_events(spark, f"{src}/*/*.parquet", f"{scratch_dir}/table", f"{scratch_dir}/ckpt")
    assert sorted(r.event_ref for r in out.collect()) == ["early", "late", "middle"]


def _auth(card, merchant, hours, code="approved"):
    return (card, "a1", merchant, "5999", T0 + dt.timedelta(hours=hours), code, "request", Decimal("1.00"))


PARAMS = dict(since="2024-06-01", now="2024-06-03T00:00:00", hours=3, threshold=2, min_fails=2)
# Made-up authorizations. Arrival order differs from time order: card 2's approval is stamped
# early and arrives last; the merchant only qualifies once the later drops arrive.
FAILS = [_auth(None, "BadShop", h, "security_code_failure") for h in (0, 1, 2)]
APPROVALS = [_auth(c, "BadShop", h) for c, h in [(1, 3), (2, 3), (3, 4), (4, 10), (5, 11), (6, 11), (1, 12)]]
OTHER = [_auth(7, "GoodShop", 5), _auth(8, "GoodShop", 20, "security_code_failure"), _auth(9, None, 3)]
DROPS = [
    [APPROVALS[6], APPROVALS[2], OTHER[0]],
    [APPROVALS[3], APPROVALS[4], FAILS[0]],
    [APPROVALS[5], APPROVALS[0], FAILS[1], FAILS[2], *OTHER[1:]],
    [APPROVALS[1]],
]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _batch_alert(spark, drops):
    every = spark.createDataFrame([r for d in drops for r in d], card_alert.AUTHORIZATION_SCHEMA)
    cards = spark.createDataFrame([(i, "active") for i in range(1, 9)], "card_id long, card_status string")
    return _rows(card_testing_alert(every, cards, report_hours=48, **PARAMS).drop("rank"))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 3, 0, 1)])
def test_stream_alert_equals_batch_alert(spark, scratch_dir, order):
    src, drops = f"{scratch_dir}/auths", [DROPS[i] for i in order]
    job = card_alert.CardTestingAlertStream(f"{scratch_dir}/state", **PARAMS)
    # The job is stopped and started again after the first two drops.
    for stop in (2, 4):
        for i in range(stop - 2, stop):
            spark.createDataFrame(drops[i], card_alert.AUTHORIZATION_SCHEMA).coalesce(1).write.parquet(f"{src}/drop_{i}")
        job.run(spark, f"{src}/*/*.parquet")
        assert _rows(job.report(spark)) == _batch_alert(spark, drops[:stop])
    assert job.report(spark).count() == 48 and job.report(spark).agg(F.sum("cards")).first()[0] == 6

    raised = job.alert_log(spark).select("hour_ts").collect()
    assert len(raised) == len({r.hour_ts for r in raised}) and len(raised) >= 1
    job.run(spark, f"{src}/*/*.parquet")
    assert _rows(job.alert_log(spark).select("hour_ts")) == sorted(map(tuple, raised))


def test_repeated_batches_change_nothing(spark, scratch_dir):
    job = card_alert.CardTestingAlertStream(f"{scratch_dir}/state", **PARAMS)
    src = f"{scratch_dir}/auths"
    for i, rows in enumerate(DROPS):
        spark.createDataFrame(rows, card_alert.AUTHORIZATION_SCHEMA).coalesce(1).write.parquet(f"{src}/drop_{i}")
    job.run(spark, f"{src}/*/*.parquet")
    report, log = _rows(job.report(spark)), _rows(job.alert_log(spark))
    # After a failure, the last batch runs again before its commit: its rows are handed on twice.
    changed = card_alert.merchant_cards(spark.createDataFrame(DROPS[3], card_alert.AUTHORIZATION_SCHEMA), PARAMS["since"])
    job.forward_first_approvals(changed, 3)
    job.run(spark, f"{src}/*/*.parquet")
    assert _rows(job.report(spark)) == report and _rows(job.alert_log(spark)) == log
