"""Named batch queries over a namespace folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
parameters of the underlying job have defaults suited to the namespace
layout described in :mod:`logtide.sources.namespace`. Queries that write
(appends, exports, published tables) open the namespace read-only and write
to a fresh overlay folder under the session's checkpoint folder, so the
source tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import adevents as ad
from logtide.operators import catch_up, click_model, compaction, delivery, json_fields, merging, misread, word_scores
from logtide.operators import cursors as cur
from logtide.operators import lexicon as lex
from logtide.operators import records as rec
from logtide.operators import retention
from logtide.operators import stats
from logtide.operators import uploads as upl
from logtide.plans import jobs
from logtide.schema import AD_EVENT_PREFIX
from logtide.session import cut_lineage
from logtide.sinks.log import publish_table
from logtide.sources.namespace import Namespace

HOT_STREAM = "adevents-firehose"
TEXT_STREAM = "console-00000"


def _ns(spark: SparkSession, tables_dir: str) -> Namespace:
    return Namespace.open(spark, tables_dir)


def _scratch(spark: SparkSession, tables_dir: str, name: str) -> Namespace:
    return Namespace.open_with_scratch_overlay(spark, tables_dir, name)


def default_reader(ns: Namespace) -> F.Column:
    """The first reader name in the cursor table, as a scalar subquery."""
    return ns.cursors().agg(F.min("reader")).scalar()


def cursor_times(ns: Namespace, reader) -> tuple[F.Column, F.Column]:
    """Two times within ``reader``'s saves, a third and two thirds into the
    span from its first to its last save (scalar subqueries, microsecond
    arithmetic)."""
    reader = reader if isinstance(reader, F.Column) else F.lit(reader)
    span = ns.cursors().where(F.col("reader") == reader).agg(
        F.unix_micros(F.min("saved_at")).alias("lo"), F.unix_micros(F.max("saved_at")).alias("hi")
    )
    lo = span.select("lo").scalar()
    width = span.select(F.col("hi") - F.col("lo")).scalar()
    return F.timestamp_micros(lo + F.floor(width / 3).cast("bigint")), F.timestamp_micros(
        lo + F.floor(2 * width / 3).cast("bigint")
    )


# --------------------------------------------------------------- scans
def scan_stream(spark: SparkSession, tables_dir: str, stream: str = HOT_STREAM) -> DataFrame:
    return rec.scan_stream(_ns(spark, tables_dir), stream)


def scan_from_txid(
    spark: SparkSession, tables_dir: str, stream: str = TEXT_STREAM, from_txid: int = 130, n: int | None = 50
) -> DataFrame:
    return rec.scan_from_txid(_ns(spark, tables_dir), stream, from_txid, n)


def scan_ranges(spark: SparkSession, tables_dir: str, reader: str | None = None, start=None, end=None) -> DataFrame:
    ns = _ns(spark, tables_dir)
    reader = reader if reader is not None else default_reader(ns)
    if start is None or end is None:
        start, end = cursor_times(ns, reader)
    return rec.scan_ranges(ns, rec.ranges_between(ns.cursors(), reader, start, end))


def list_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.list_streams(_ns(spark, tables_dir))


def describe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.describe_records(_ns(spark, tables_dir))


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.decode_payload(_ns(spark, tables_dir))


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upl.upload_lines(_ns(spark, tables_dir).uploads()).select("file_id", "line_no", "line")


def encode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upl.encode_lines(upl.upload_lines(_ns(spark, tables_dir).uploads()))


def upload_decode_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every upload; files that do not decode go, body included, to the
    ``uploads_quarantine`` table, and the upload rows of the files that do
    are passed on in ``uploads_ready`` for appending. The checks are
    materialised once, so both tables and the result agree."""
    ns = _scratch(spark, tables_dir, "upload-check")
    checked = publish_table(upl.validate_uploads(ns.uploads()), ns.overlay_path("upload_checks"))
    bad = ns.uploads().join(checked.where(~F.col("valid")).select("file_id"), "file_id", "left_semi")
    bad.write.parquet(ns.overlay_path("uploads_quarantine"))
    ready = ns.uploads().join(checked.where(F.col("valid")).select("file_id"), "file_id", "left_semi")
    ready.write.parquet(ns.overlay_path("uploads_ready"))
    return checked


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upl.duplicate_uploads(_ns(spark, tables_dir).uploads())


# --------------------------------------------------------------- stats
def stream_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.stream_stats(_ns(spark, tables_dir))


def stream_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints snapshot, saved as a table and read back."""
    ns = _scratch(spark, tables_dir, "endpoints")
    return publish_table(stats.stream_endpoints(ns), ns.overlay_path("stream_endpoints"))


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.payload_size_stats(_ns(spark, tables_dir))


def hourly_stream_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hourly_stream_volume(_ns(spark, tables_dir))


def txid_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.txid_audit(_ns(spark, tables_dir))


def reader_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.reader_backlog(_ns(spark, tables_dir))


def reader_catch_up_job(spark: SparkSession, tables_dir: str, reader: str | None = None) -> DataFrame:
    """Land all records after a reader's latest cursors (by default the first reader by name), then save new cursors."""
    ns = _scratch(spark, tables_dir, "catch-up")
    return catch_up.catch_up(ns, reader if reader is not None else ns.cursors().agg(F.min("reader")).first()[0])


def cursor_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cur.cursor_regressions(_ns(spark, tables_dir).cursors())


def registry_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.registry_merge(_scratch(spark, tables_dir, "registry"))


# --------------------------------------------------------------- ad events
def ad_event_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every ad-event record; valid events and quarantined records are
    written to two tables that together hold every record once."""
    ns = _scratch(spark, tables_dir, "ingest")
    parsed = cut_lineage(ad.ingest(ad.ad_event_records(ns)).drop("event_ms"))
    parsed.where(F.col("valid")).write.mode("overwrite").parquet(ns.overlay_path("ad_events"))
    bad = parsed.where(~F.col("valid")).select("stream", "pos", "reason")
    bad = ad.ad_event_records(ns).join(bad, ["stream", "pos"]).select("stream", "pos", "txid", "payload", "reason")
    bad.write.mode("overwrite").parquet(ns.overlay_path("ad_events_quarantine"))
    return parsed


def ad_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ns = _scratch(spark, tables_dir, "dedup")
    out = ad.dedup_resent(ns.distinct_records(prefixes=(AD_EVENT_PREFIX,)))
    path = ns.overlay_path("ad_events_dedup")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("stream", "pos", "txid", "copies")


def format_ad_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.format_events(_ns(spark, tables_dir))


def campaign_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.campaign_funnel(_ns(spark, tables_dir))


def campaign_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily campaign report, written partitioned by day; only the days it
    recomputes are overwritten (dynamic partition overwrite)."""
    ns = _scratch(spark, tables_dir, "daily")
    report = ad.campaign_daily_report(ns)
    path = ns.overlay_path("campaign_daily_report")
    writer = report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)
    back = spark.read.parquet(path)
    return back.select("campaign_id", "day", "events", "views", "clicks", "purchases", "users")


def unknown_ad_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.unknown_ad_events(_ns(spark, tables_dir))


def ad_type_event_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.ad_type_event_mix(_ns(spark, tables_dir))


def page_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.page_reach(_ns(spark, tables_dir))


def distinct_users_per_campaign_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.distinct_users_per_campaign_approx(_ns(spark, tables_dir))


def top_ads_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.top_ads(_ns(spark, tables_dir))


def event_lag_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.event_lag_quantiles(_ns(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad.late_event_report(_ns(spark, tables_dir))


def campaign_lookup_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.publish_campaign_lookup(_scratch(spark, tables_dir, "lookup"))


# --------------------------------------------------------------- lexicon
def lexicon_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    ns = _scratch(spark, tables_dir, "lexicon")
    checked = lex.lexicon_validate(ns.lexicon())
    flagged = checked.where(F.col("padded") | F.col("conflict") | F.col("case_variant") | F.col("multiword"))
    flagged.write.mode("overwrite").parquet(ns.overlay_path("lexicon_quarantine"))
    return checked


# --------------------------------------------------------------- writes
def first_upload_id(ns: Namespace) -> int:
    return ns.uploads().agg(F.min("file_id")).first()[0]


def console_append_job(spark: SparkSession, tables_dir: str, file_id: int | None = None, stream: str = TEXT_STREAM) -> DataFrame:
    ns = _scratch(spark, tables_dir, "console-append")
    return jobs.console_append(ns, file_id if file_id is not None else first_upload_id(ns), stream)


def file_copy_append_job(
    spark: SparkSession, tables_dir: str, file_id: int | None = None, stream: str = "filecopy-00000"
) -> DataFrame:
    ns = _scratch(spark, tables_dir, "file-copy")
    return jobs.file_copy_append(ns, file_id if file_id is not None else first_upload_id(ns), stream)


def bulk_append_sequenced(spark: SparkSession, tables_dir: str, stream: str = TEXT_STREAM) -> DataFrame:
    return jobs.bulk_append_sequenced(_scratch(spark, tables_dir, "bulk-seq"), stream)


def bulk_append_timestamped(spark: SparkSession, tables_dir: str, stream: str = "filecopy-bulk") -> DataFrame:
    return jobs.bulk_append_timestamped(_scratch(spark, tables_dir, "bulk-ts"), stream)


def append_round_robin(
    spark: SparkSession, tables_dir: str, streams: tuple[str, ...] = ("spread-a", "spread-b", "spread-c")
) -> DataFrame:
    return jobs.append_round_robin(_scratch(spark, tables_dir, "round-robin"), list(streams))


def rebalance_hot_stream(
    spark: SparkSession, tables_dir: str, source: str = HOT_STREAM, k: int = 4, prefix: str = "firehose-part"
) -> DataFrame:
    return jobs.rebalance_stream(_scratch(spark, tables_dir, "rebalance"), source, k, prefix)


def write_chunked(spark: SparkSession, tables_dir: str, max_records: int = 300) -> DataFrame:
    ns = _scratch(spark, tables_dir, "chunks")
    return jobs.write_chunked(ns, ns.overlay_path("chunks"), max_records)


def ad_event_load_job(
    spark: SparkSession, tables_dir: str, rate: int = 3000, start_ms: int = 1_772_409_600_000
) -> DataFrame:
    return jobs.ad_event_load(_scratch(spark, tables_dir, "load"), rate, start_ms)


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON fields of each stream's payloads with their types and where each first and last appears."""
    return json_fields.field_profile(_ns(spark, tables_dir))


def ad_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a click model on all ad events, save its weights as ``ad_click_weights``, and rate every ad type and page."""
    ns = _scratch(spark, tables_dir, "clicks")
    counts = cut_lineage(click_model.placements(ns))
    weights = publish_table(click_model.fit_clicks(counts), ns.overlay_path("ad_click_weights"))
    return click_model.rate_clicks(counts, weights).select("ad_type", "page_id", "events", "clicks", "p_click")


def ad_event_sustained_load(
    spark: SparkSession, tables_dir: str, rate: int = 1000, start_ms: int = 1_772_409_600_000, seconds: int = 5
) -> DataFrame:
    """Generate ``seconds`` of ad events at ``rate`` a second and spread them over the registered streams."""
    rows = jobs.ad_event_load(_scratch(spark, tables_dir, "sustained-load"), rate, start_ms, seconds=seconds)
    return rows.select((F.col("k") - 1).alias("i"), "stream", "event_time", "text")


def stream_retention_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop each stream's records before its truncation mark, and report what went."""
    return retention.trim_log(_scratch(spark, tables_dir, "trim"))


def namespace_compaction(spark: SparkSession, tables_dir: str, target_bytes: int = 134_217_728) -> DataFrame:
    """Rewrite the log into fewer and larger files, and report files and bytes of each stream before and after."""
    return compaction.compact_log(_scratch(spark, tables_dir, "compaction"), target_bytes)


def ad_event_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each purchase to the user's latest earlier click in the same campaign."""
    return ad.credited_clicks(_ns(spark, tables_dir))


def merge_streams_ordered(spark: SparkSession, tables_dir: str, target: str = "merged-adevents") -> DataFrame:
    """Merge all ad-event streams into the new stream ``target`` by time of writing."""
    return merging.merge_streams(_scratch(spark, tables_dir, "merge"), AD_EVENT_PREFIX, target)


def misread_text_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair payloads whose UTF-8 text was read as ISO-8859-1 before it was appended."""
    return misread.repair_log(_scratch(spark, tables_dir, "repair"))


def upload_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each uploaded file are in the log, and where; ``undelivered_lines`` holds the rest for the next copy."""
    ns = _scratch(spark, tables_dir, "delivery")
    lines = cut_lineage(upl.upload_lines(ns.uploads()).select("file_id", "line_no", "line"))
    found = cut_lineage(delivery.delivered_lines(ns, lines))
    left = lines.join(found.select("file_id", "delivered"), "file_id", "left").where("line_no >= coalesce(delivered, 0)")
    left.drop("delivered").write.parquet(ns.overlay_path("undelivered_lines"))
    sizes = ns.uploads().select("file_id").join(lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines")), "file_id", "left")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("lines", "delivered")]
    return sizes.join(found, "file_id", "left").select("file_id", *numbers, "stream", "first_pos")
