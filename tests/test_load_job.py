"""The ad-event load generator: event count and times from the rate, round
robin over the registered streams, the canonical text, the campaign lookup,
and every event appended to its stream."""

from __future__ import annotations

import collections
import json
import os
import re

import pytest
from pyspark.sql import functions as F

import brute
from logtide.plans import jobs
from logtide.sources.namespace import Namespace

START_MS = 1_772_409_600_000
KEYS = ["user_id", "page_id", "ad_id", "ad_type", "event_type", "event_time", "ip_address"]
UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("rate", [3000, 7])
def test_ad_event_load(spark, tables_dir, rate):
    ns = Namespace.open_with_scratch_overlay(spark, tables_dir, "load")
    streams = sorted(r["stream"] for r in brute.table(tables_dir, "log_streams"))
    period = 10**9 // rate
    count = 10**9 // period

    rows = sorted(jobs.ad_event_load(ns, rate, START_MS).collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(1, count + 1))
    lookup = spark.read.parquet(ns.overlay_path("campaign_lookup")).collect()
    ads = {r.ad_id: r.campaign_id for r in lookup}
    assert len(lookup) == len(ads) == 1000
    assert all(n == 10 for n in collections.Counter(ads.values()).values()) and len(set(ads.values())) == 100

    for r in rows:
        assert r.event_time == START_MS + (r.k * period) // 10**6
        assert r.stream == streams[(r.k - 1) % len(streams)]
        event = json.loads(r.text)
        assert list(event) == KEYS
        assert r.text == "{" + ", ".join(f'"{k}": "{event[k]}"' for k in KEYS) + "}"
        assert event["event_time"] == str(r.event_time)
        assert event["ad_id"] in ads
        assert UUID.match(event["user_id"]) and UUID.match(event["page_id"])
        assert event["ad_type"] in {"banner", "modal", "sponsored-search", "mail", "mobile"}
        assert event["event_type"] in {"view", "click", "purchase"}

    if rate >= 3000:
        # Uniform choices: each of the three event types within 15% of a third.
        types = collections.Counter(json.loads(r.text)["event_type"] for r in rows)
        assert all(abs(n - count / 3) <= 0.15 * count / 3 for n in types.values())

    before = {s: max((p for (t, p) in brute.distinct_records(tables_dir) if t == s), default=-1) for s in streams}
    for s in streams:
        mine = [r for r in rows if r.stream == s]
        written = ns.records([s]).where(F.col("pos") > before[s]).orderBy("pos").collect()
        assert [bytes(w.payload) for w in written] == [r.text.encode("utf-8") for r in mine]
        txids = [w.txid for w in written]
        assert txids == sorted(txids)
