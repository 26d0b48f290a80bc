"""Records that arrive late, out of order, or in odd forms. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from logtide.functions.adevents import parse_ad_events
from logtide.operators.records import range_bounds, scan_ranges
from logtide.operators.stats import stream_endpoints
from logtide.sinks.log import append_records
from logtide.session import work_dir
from logtide.sources.namespace import Namespace
from logtide.streaming import jobs as sj

HOUR = 3_600_000
START = 1_772_409_600_000
SCHEMA = "pos bigint, txid bigint, payload binary, stream string"


def event(user: str, time: int) -> bytes:
    fields = {"user_id": user, "page_id": "p", "ad_id": "a", "ad_type": "mail", "event_type": "view"}
    return json.dumps(fields | {"event_time": str(time), "ip_address": "1.2.3.4"}).encode()


def feed(spark, root, files):
    """A log folder that a stream reads one file at a time, in the given order."""
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log_records")
    return Namespace.open(spark, root)


def test_streams_hours_apart_lose_no_record(spark):
    root = work_dir(spark, "late")
    files = [
        [(10, START + 9 * HOUR, event("u1", START + 9 * HOUR), "adevents-a")],
        [(20, START, event("u2", START), "adevents-b"), (10, START + 9 * HOUR, event("u1", START + 9 * HOUR), "adevents-a")],
        [(30, START + 60_000, event("u2", START), "adevents-b"), (5, START + HOUR, event("u3", START + HOUR), "adevents-a")],
        [(40, START + 2 * HOUR, event("u2", START), "adevents-b")],
    ]
    ns = feed(spark, root, files)
    sj.ad_event_dedup_stream(ns, f"{root}/kept", f"{root}/c1", available_now=True, max_files_per_trigger=1)
    kept = {(r.stream, r.pos) for r in sj.read_dedup_stream(spark, f"{root}/kept").collect()}
    # 30 repeats 20 within ten minutes; 40 does so two hours later and stays.
    assert kept == {("adevents-a", 10), ("adevents-a", 5), ("adevents-b", 20), ("adevents-b", 40)}
    sj.user_sessions(ns, f"{root}/sessions", f"{root}/c2", available_now=True, max_files_per_trigger=1)
    found = {(r.user_id, r.n_events) for r in sj.read_user_sessions(spark, f"{root}/sessions").collect()}
    assert found == {("u1", 1), ("u2", 3), ("u3", 1)}


def test_appends_keep_earlier_records_in_any_layout(spark):
    rows = spark.createDataFrame([(k, k, b"x", "s") for k in range(3)], SCHEMA)
    for layout in ("file.parquet", "flat", "partitioned"):
        root = work_dir(spark, "append")
        writer = rows.write.partitionBy("stream") if layout == "partitioned" else rows.write
        writer.parquet(f"{root}/log_records.parquet" if layout == "file.parquet" else f"{root}/log_records")
        ns = Namespace.open(spark, root)
        append_records(ns, spark.createDataFrame([(9, 9, b"y", "s"), (1, 1, b"z", "")], SCHEMA))
        want = [("", 1), ("s", 0), ("s", 1), ("s", 2), ("s", 9)]
        assert sorted((r.stream, r.pos) for r in ns.records().collect()) == want
        query = ns.read_records_stream().writeStream.format("parquet").option("checkpointLocation", f"{root}/c")
        query.trigger(availableNow=True).start(f"{root}/out").awaitTermination()
        assert sorted((r.stream, r.pos) for r in spark.read.parquet(f"{root}/out").collect()) == want


def test_only_one_json_object_is_an_event(spark):
    good = event("u", START).decode()
    bare = good.replace(f'"{START}"', str(START))
    cases = {
        good: None, f" {good}\n": None, bare: None, f"{good} xyz": "bad_json", good + good: "bad_json",
        f"{good},5": "bad_json", f"[{good}]": "bad_json", good[:-1] + ', "ad_id": "b"}': "bad_json",
        good.replace(str(START), f"{START}\\n"): "missing_field", bare.replace(str(START), f"{START}.0"): "missing_field",
    }
    rows = spark.createDataFrame([(k, 0, text.encode(), "adevents-a") for k, text in enumerate(cases)], SCHEMA)
    found = {r.pos: r.reason for r in parse_ad_events(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_fields_of_odd_events_keep_their_types_and_texts(spark):
    good = json.loads(event("u", START))
    odd = 'é "\\ \n\t\u0000 \U0001f600'
    no_event, incomplete = ("bad_json", None, None, None), ("missing_field", None, "1.2.3.4", START)
    cases = [(text, no_event) for text in ("[]", "5", "", "null", '"{"', json.dumps([good]))]
    cases += [(json.dumps(good | {"user_id": user}), incomplete) for user in (5, None, ["u"])]
    cases += [(json.dumps(good | {"user_id": odd}, ensure_ascii=ascii), (None, odd, "1.2.3.4", START)) for ascii in (True, False)]
    cases += [
        ("{}", ("missing_field", None, None, None)),
        (json.dumps(good | {"user_id": ""}), (None, "", "1.2.3.4", START)),
        (json.dumps({"USER_ID": "v"} | good), (None, "u", "1.2.3.4", START)),
        (json.dumps(good | {"ip_address": 7, "more": {"user_id": 5, "event_time": "1"}}), (None, "u", None, START)),
    ]
    times = {12: 12, "007": 7, 1.5: None, 10**30: None, "9" * 30: None}
    for time, ms in times.items():
        cases.append((json.dumps(good | {"event_time": time}), ("missing_field" if ms is None else None, "u", "1.2.3.4", ms)))
    rows = [(k, 0, text.encode(), "adevents-a") for k, (text, _) in enumerate(cases)]
    rows += [(97, 0, b"\xff", "adevents-a"), (98, 0, None, "adevents-a")]
    parsed = parse_ad_events(spark.createDataFrame(rows, SCHEMA))
    found = {r.pos: (r.reason, r.user_id, r.ip_address, r.event_ms) for r in parsed.collect()}
    bad_utf8 = ("bad_utf8", None, None, None)
    assert found == {k: want for k, (_, want) in enumerate(cases)} | {97: bad_utf8, 98: bad_utf8}
    # The texts of all fields come from one pass; only their types are looked up one by one.
    plan = parsed.where("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert "$.user_id, VariantType" in plan and "$.user_id, StringType" not in plan


def test_range_bounds_reach_the_scan(spark, data_root):
    ns = Namespace.open(spark, f"{data_root}/sf0.001")
    ranges = spark.createDataFrame([("console-00000", 5, 50)], "stream string, from_pos bigint, until_pos bigint")
    plan = scan_ranges(ns, ranges)._jdf.queryExecution().toString()
    assert "GreaterThan(pos,5)" in plan and "LessThanOrEqual(pos,50)" in plan
    assert scan_ranges(ns, ranges).where(~F.col("pos").between(6, 50)).isEmpty()


def test_bounds_of_many_streams_stay_short_enough_to_compile(spark):
    streams = [f"s{k:03d}" for k in range(150)]
    rows = [(pos, pos, b"x", s) for s in streams for pos in range(4)]
    ns = feed(spark, work_dir(spark, "many-ranges"), [rows + rows[:9]])
    # From the start, between two positions, nothing new, set back behind its end, and no end.
    kinds = [(None, 1), (1, 3), (3, 3), (3, 1), (None, None)]
    ranges = [(s, *kinds[k % 5]) for k, s in enumerate(streams)]
    ranges = spark.createDataFrame(ranges, "stream string, from_pos bigint, until_pos bigint")
    want = [(s, pos) for k, s in enumerate(streams) for pos in {0: (0, 1), 1: (2, 3)}.get(k % 5, ())]
    assert sorted((r.stream, r.pos) for r in scan_ranges(ns, ranges).collect()) == want
    code = ns.records().where(range_bounds(ranges))._jdf.queryExecution().debug().codegenToSeq()
    assert 0 < code.apply(0)._3().maxMethodCodeSize() < 8000


def test_streams_without_new_records_do_not_widen_the_bounds(spark):
    ranges = [("a", 5, 5), ("b", 70, 90), ("c", 200, 100)]
    ranges = spark.createDataFrame(ranges, "stream string, from_pos bigint, until_pos bigint")
    records = spark.createDataFrame([(pos, s) for s in "abc" for pos in (6, 80, 150)], "pos bigint, stream string")
    assert [tuple(r) for r in records.where(range_bounds(ranges, groups=1)).collect()] == [(80, "b")]


def test_endpoints_aggregate_the_log_once(spark):
    root = work_dir(spark, "endpoints")
    spark.createDataFrame([("b", None), ("none", None)], "stream string, created_at timestamp").write.parquet(f"{root}/log_streams")
    ns = feed(spark, root, [[(5, 1, b"new", "a"), (2, 7, b"old", "a"), (5, 1, b"new", "a")], [(0, 3, b"", "b"), (4, 4, b"x", "")]])
    ends = stream_endpoints(ns)
    want = [("", 4, 4, b"x"), ("a", 2, 5, b"new"), ("b", 0, 0, b""), ("none", None, -1, None)]
    assert sorted((r.stream, r.first_pos, r.last_pos, r.last_payload and bytes(r.last_payload)) for r in ends.collect()) == want
    # Beside the kept positions, the log is only read for the newest payloads.
    leaves = ends._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(k).toString() for k in range(leaves.size())]
    assert len([leaf for leaf in leaves if leaf.startswith("Relation [pos")]) == 1


def test_resends_beside_a_future_txid_and_out_of_order(spark):
    root = work_dir(spark, "resends")
    day = 24 * HOUR
    same, other = event("u1", START), event("u2", START)
    files = [
        # The clock of one writer is two days ahead; 20 resends 10 after that.
        [(10, START, same, "adevents-a"), (11, START + 2 * day, event("u9", START), "adevents-a")],
        [(20, START + 1000, same, "adevents-a")],
        # The later copy is read first.
        [(40, START + 5000, other, "adevents-a")],
        [(30, START + 4000, other, "adevents-a"), (10, START, same, "adevents-a")],
        [(50, START + day, same, "adevents-a"), (20, START + 1000, same, "adevents-a")],
    ]
    ns = feed(spark, root, files)
    sj.ad_event_dedup_stream(ns, f"{root}/kept", f"{root}/c", available_now=True, max_files_per_trigger=1)
    assert sorted(r.pos for r in sj.read_dedup_stream(spark, f"{root}/kept").collect()) == [10, 11, 30, 50]


def test_tails_drop_late_copies_without_state_for_each_record(spark):
    root = work_dir(spark, "copies")
    rows = [(3 * k, k, b"x", s) for s in ("a", "b") for k in range(3000)]
    files = [rows[:2500], rows[2000:5000], [rows[7], rows[2999], rows[5999]], rows[4990:] + [(4, 1, b"late", "a")]]
    ns = feed(spark, root, files)
    sj.tail_to_table(ns, "a", 0, f"{root}/out", f"{root}/c", available_now=True, max_files_per_trigger=1)
    got = sorted(r.pos for r in sj.read_tail_table(spark, f"{root}/out").collect())
    assert got == sorted([4, *(3 * k for k in range(3000))])
    noted = spark.read.parquet(f"{root}/c_read/keys")
    assert noted.count() == 3001
