"""Event times that no timestamp can hold. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from logtide.operators import adevents as ad
from logtide.plans import queries as q
from logtide.plans import streaming_queries as sq
from logtide.session import work_dir
from logtide.sources.namespace import Namespace

START = 1_772_409_600_000
TIMES = {"u1": START, "u2": 9_223_372_036_854_775_807, "u3": 10**24, "u4": 253_402_300_799_999, "u5": 253_402_300_800_000}


@pytest.fixture(scope="module")
def tables_dir(spark):
    root = work_dir(spark, "times")
    rows = []
    for pos, (user, time) in enumerate(TIMES.items()):
        for kind in ("click", "view", "purchase"):
            fields = {"user_id": user, "page_id": "p", "ad_id": "a", "ad_type": "mail", "event_type": kind}
            time += kind == "purchase" and user == "u1"
            payload = json.dumps(fields | {"event_time": str(time), "ip_address": "1.2.3.4"}).encode()
            rows.append((10 * pos + len(rows) % 3, START, payload, "adevents-a"))
    spark.createDataFrame(rows, "pos long, txid long, payload binary, stream string").write.parquet(f"{root}/log_records")
    ads = spark.createDataFrame([(1, "c", "a", dt.datetime(2026, 3, 2))], "seq long, campaign_id string, ad_id string, written_at timestamp")
    ads.write.parquet(f"{root}/campaign_ads")
    return root


def test_ingest_quarantines_them(spark, tables_dir):
    rows = q.ad_event_ingest(spark, tables_dir).collect()
    assert {row["user_id"]: (row["valid"], row["reason"]) for row in rows} == {
        "u1": (True, None), "u4": (True, None), **dict.fromkeys(["u2", "u3", "u5"], (False, "missing_field"))
    }


def test_no_query_fails_on_them(spark, tables_dir):
    assert {(r["day"].year, r["events"]) for r in q.campaign_daily_report(spark, tables_dir).collect()} == {(2026, 3), (9999, 3)}
    assert q.unknown_ad_events(spark, tables_dir).collect() == []
    assert {r["n"] for r in q.ad_type_event_mix(spark, tables_dir).collect()} == {1}
    credited = {r["user_id"]: r["click_pos"] for r in q.ad_event_attribution(spark, tables_dir).collect()}
    assert credited == {"u1": 0, "u4": None}
    assert {r["views"] for r in sq.campaign_window_counts(spark, tables_dir).collect()} == {1}
    assert {r["n_events"] for r in sq.active_users_per_minute_approx(spark, tables_dir).collect()} == {3}
    assert {(r["user_id"], r["n_events"]) for r in sq.user_sessions(spark, tables_dir).collect()} == {("u1", 3), ("u4", 3)}


def test_clicks_are_put_in_order_without_parsing_them_again(spark, data_root, monkeypatch):
    plans, ordered = [], ad.with_last_before

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return ordered(df, *rest)

    monkeypatch.setattr(ad, "with_last_before", noted)
    assert ad.credited_clicks(Namespace.open(spark, f"{data_root}/sf0.001")).count()
    assert len(plans) == 1 and "payload" not in plans[0]
