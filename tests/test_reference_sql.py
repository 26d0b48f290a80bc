"""Every query that has reference SQL returns exactly the rows of that SQL
run on DuckDB over the same tables, on a regular table set and on the odd
one (nulls, copied rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from logtide.plans import queries as q
from logtide.plans import sql as reference_sql
from logtide.plans import streaming_queries as sq

QUERIES = {
    "scan_stream": q.scan_stream,
    "stream_retention_trim": q.stream_retention_trim,
    "ad_event_attribution": q.ad_event_attribution,
    "scan_from_txid": q.scan_from_txid,
    "scan_ranges": q.scan_ranges,
    "list_streams": q.list_streams,
    "describe_records": q.describe_records,
    "stream_stats": q.stream_stats,
    "stream_endpoints": q.stream_endpoints,
    "payload_size_stats": q.payload_size_stats,
    "hourly_stream_volume": q.hourly_stream_volume,
    "txid_audit": q.txid_audit,
    "reader_backlog": q.reader_backlog,
    "cursor_regressions": q.cursor_regressions,
    "registry_merge": q.registry_merge,
    "campaign_lookup_current": q.campaign_lookup_current,
    "lexicon_validate": q.lexicon_validate,
    "duplicate_uploads": q.duplicate_uploads,
    "write_chunked": q.write_chunked,
    "rebalance_hot_stream": q.rebalance_hot_stream,
    "ad_event_dedup": q.ad_event_dedup,
    "ad_event_ingest": q.ad_event_ingest,
    "campaign_funnel": q.campaign_funnel,
    "campaign_daily_report": q.campaign_daily_report,
    "unknown_ad_events": q.unknown_ad_events,
    "ad_type_event_mix": q.ad_type_event_mix,
    "page_reach": q.page_reach,
    "late_event_report": q.late_event_report,
    "format_ad_event": q.format_ad_event,
    "campaign_window_counts": sq.campaign_window_counts,
    "tail_stream": sq.tail_stream,
    "tail_namespace_discover": sq.tail_namespace_discover,
    "ad_event_dedup_stream": sq.ad_event_dedup_stream,
    "user_sessions": sq.user_sessions,
}


def test_every_reference_sql_has_a_query():
    assert set(reference_sql.available()) <= set(QUERIES)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_root, tables, name):
    if name not in reference_sql.available():
        pytest.skip("no reference SQL")
    tables_dir = os.path.join(data_root, tables)
    got = rows_of_spark(QUERIES[name](spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), reference_sql.load(name))
    assert got == want, diff(got, want)
    assert len(got) > 0 or name in {"cursor_regressions", "duplicate_uploads"}
