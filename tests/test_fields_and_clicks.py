"""The JSON field profile and the click model, against plain versions. All records are made up for the tests."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

import brute
from logtide.operators.click_model import fit_clicks, rate_clicks
from logtide.operators.json_fields import typed_fields
from logtide.plans import queries as q


@pytest.mark.parametrize(
    "text, fields",
    [
        ('{"a": 1, "a": "x", "a": 2, "b": null}', [("a", "number"), ("a", "string"), ("b", "null")]),
        ('\n {"\\u0061": [], "A ": {"x": 1, "x": 2}, "": true} \t', [("", "boolean"), ("A ", "object"), ("a", "array")]),
        ("{}", []),
        ('{"a": ' + "9" * 5000 + "}", [("a", "number")]),
        *((text, None) for text in ['{"a": 1} x', '{"a": 1}{}', "[{}]", "1", "", '{"a": NaN}', "{'a': 1}", '{"a": 1,}', '\ufeff{"a": 1}', '{"a']),
    ],
)
def test_typed_fields(text, fields):
    assert typed_fields(text) == fields


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profile_equals_a_plain_count(spark, data_root, tables):
    tables_dir = os.path.join(data_root, tables)
    seen, objects = collections.defaultdict(list), collections.Counter()
    for (stream, pos), row in brute.distinct_records(tables_dir).items():
        fields = typed_fields(brute.decode(row["payload"])) if brute.well_formed(row["payload"]) else None
        objects[stream] += fields is not None
        for field in fields or ():
            seen[stream, *field].append(pos)
    want = {(*key, len(at), min(at), max(at), objects[key[0]]) for key, at in seen.items()}
    assert {tuple(row) for row in q.payload_field_profile(spark, tables_dir).collect()} == want


def loss_slopes(rows, weights, penalty):
    """Slopes of the mean loss in every weight; all are 0 at the minimum."""
    total, slopes = sum(row[2] for row in rows), collections.Counter()
    for kind, page, events, clicks in rows:
        odds = sum(weights[key] for key in [("base", ""), ("ad_type", kind), ("page", page)])
        for key in [("base", ""), ("ad_type", kind), ("page", page)]:
            slopes[key] += (events / (1 + np.exp(-odds)) - clicks) / total
    return {key: slope + (key[0] != "base") * 2 * penalty * weights[key] for key, slope in slopes.items()}


@pytest.mark.parametrize("seed", range(3))
def test_clicks_reach_the_minimum(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [
        (kind, f"p{page}", int(events), int(rng.binomial(events, [0.001, 0.3, 1][page % 3])))
        for page in range(60)
        for kind in ("banner", " Banner", "mail", "")
        if (events := rng.integers(0, [3, 2000][page % 2]))
    ]
    counts = spark.createDataFrame(rows, "ad_type string, page_id string, events long, clicks long")
    fitted = fit_clicks(counts)
    weights = {(row["kind"], row["name"]): row["weight"] for row in fitted.collect()}
    assert max(map(abs, loss_slopes(rows, weights, 0.00005).values())) < 1e-10
    new = spark.createDataFrame([("banner", "p1"), ("banner", "unseen"), ("unseen", "unseen")], "ad_type string, page_id string")
    rated = {(row["ad_type"], row["page_id"]): row["p_click"] for row in rate_clicks(new, fitted).collect()}
    base, banner = weights["base", ""], weights["ad_type", "banner"]
    odds = [base + banner + weights["page", "p1"], base + banner, base]
    assert [rated["banner", "p1"], rated["banner", "unseen"], rated["unseen", "unseen"]] == pytest.approx(1 / (1 + np.exp(-np.array(odds))))


def test_clicks_without_both_outcomes(spark):
    schema = "ad_type string, page_id string, events long, clicks long"
    for clicks, p in ((0, 0.0), (4, 1.0)):
        counts = spark.createDataFrame([("a", "p", 4, clicks)], schema)
        assert [row["p_click"] for row in rate_clicks(counts, fit_clicks(counts)).collect()] == [p]
    assert fit_clicks(counts.limit(0)).collect() == []


def test_sustained_load_repeats_each_second(spark, data_root):
    tables_dir, start = os.path.join(data_root, "sf0.001"), 1_000
    streams = sorted(row["stream"] for row in brute.table(tables_dir, "log_streams"))
    rate, seconds = 300, 3
    period = 10**9 // rate
    each = 10**9 // period
    rows = q.ad_event_sustained_load(spark, tables_dir, rate, start, seconds).collect()
    want = {
        (d * each + k - 1, streams[(d * each + k - 1) % len(streams)], start + 1000 * d + k * period // 10**6)
        for d in range(seconds)
        for k in range(1, each + 1)
    }
    assert len(rows) == len(want) and {(r["i"], r["stream"], r["event_time"]) for r in rows} == want
    assert all(f'"event_time": "{r["event_time"]}"' in r["text"] for r in rows)
