"""Ad-event analytics: ingest, resend collapsing and campaign roll-ups.

The campaign lookup (one row per ad) grows with the number of ads, not with
the event volume; it is broadcast after its size is checked. Every roll-up
is a two-phase aggregate; exact distinct counts aggregate per
``(group, user)`` first, in the same pass as the other measures, so a hot
campaign is spread over many tasks and the events are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.adevents import STRING_FIELDS, canonical_event_text, parse_ad_events
from logtide.operators.joins import checked_broadcast
from logtide.operators.ordered import with_last_before
from logtide.schema import AD_EVENT_PREFIX
from logtide.session import cut_lineage
from logtide.sources.namespace import Namespace

INGEST_COLUMNS = ["stream", "pos", "txid", *STRING_FIELDS, "event_time", "valid", "reason"]


def ad_event_records(ns: Namespace) -> DataFrame:
    return ns.distinct_records(prefixes=(AD_EVENT_PREFIX,))


def ingest(records: DataFrame) -> DataFrame:
    """Every ad-event record with its typed fields, ``valid`` and ``reason``;
    ``event_ms`` carries the event time as epoch ms."""
    return parse_ad_events(records.select("stream", "pos", "txid", "payload")).select(*INGEST_COLUMNS, "event_ms")


def valid_events(ns: Namespace) -> DataFrame:
    return ingest(ad_event_records(ns)).where(F.col("valid"))


def ad_campaigns(campaign_ads: DataFrame) -> DataFrame:
    """Each ad's campaign: the ``campaign_id`` of the highest-seq write with
    exactly that ``ad_id``; deletions (null ``ad_id``) are ignored."""
    return (
        campaign_ads.where(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(F.max_by("campaign_id", "seq").alias("campaign_id"))
    )


def mapped_events(ns: Namespace) -> DataFrame:
    """Valid events with their campaign; events of unmapped ads drop out."""
    lookup = checked_broadcast(ad_campaigns(ns.campaign_ads()))
    return valid_events(ns).join(lookup, "ad_id")


def _type_counts():
    et = F.col("event_type")
    return [
        F.count(F.when(et == "view", 1)).alias("views"),
        F.count(F.when(et == "click", 1)).alias("clicks"),
        F.count(F.when(et == "purchase", 1)).alias("purchases"),
    ]


def campaign_funnel(ns: Namespace) -> DataFrame:
    agg = mapped_events(ns).groupBy("campaign_id").agg(*_type_counts())
    ctr = F.when(F.col("views") > 0, F.col("clicks").cast("double") / F.col("views"))
    return agg.withColumn("ctr", ctr)


def _by_value_then_group(df: DataFrame, by: list[str], value: str, out: str, inner: list, outer: list) -> DataFrame:
    """Roll-up with an exact distinct count in one pass over ``df``: first
    aggregate per ``(by, value)`` (``inner``, with map-side combining), then
    per ``by`` (``outer`` combines the partials; ``out`` counts the distinct
    non-null values). The first level spreads a hot group over many tasks."""
    return df.groupBy(*by, value).agg(*inner).groupBy(*by).agg(*outer, F.count(value).alias(out))


def _sum(name: str):
    return F.sum(name).alias(name)


def campaign_daily_report(ns: Namespace) -> DataFrame:
    ev = mapped_events(ns).withColumn("day", F.to_date("event_time"))
    kinds = ["events", "views", "clicks", "purchases"]
    report = _by_value_then_group(
        ev, ["campaign_id", "day"], "user_id", "users", [F.count(F.lit(1)).alias("events"), *_type_counts()], [_sum(k) for k in kinds]
    )
    return report.select("campaign_id", "day", *kinds, "users")


def unknown_ad_events(ns: Namespace) -> DataFrame:
    known = checked_broadcast(ns.campaign_ads().where(F.col("ad_id").isNotNull()).select("ad_id").distinct())
    ev = valid_events(ns).join(known, "ad_id", "left_anti")
    inner = [F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")]
    outer = [_sum("n"), F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")]
    return _by_value_then_group(ev, ["ad_id"], "stream", "streams", inner, outer)


def ad_type_event_mix(ns: Namespace) -> DataFrame:
    ev = valid_events(ns)
    return ev.groupBy(F.to_date("event_time").alias("day"), "ad_type", "event_type").agg(F.count(F.lit(1)).alias("n"))


def page_reach(ns: Namespace) -> DataFrame:
    ev = valid_events(ns)
    inner = [F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("event_type") == "view", 1)).alias("views")]
    reach = _by_value_then_group(ev, ["page_id"], "user_id", "users", inner, [_sum("events"), _sum("views")])
    return reach.select("page_id", "events", "users", "views")


def distinct_users_per_campaign_approx(ns: Namespace, lg_k: int = 14) -> DataFrame:
    return mapped_events(ns).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("user_id"), lg_k)).alias("users_approx")
    )


def top_ads(ns: Namespace, k: int = 20) -> DataFrame:
    """The ``k`` most viewed ads. Views per ad are summed in one pass with
    map-side combining (one partial count per ad and task), so the counts
    are exact; ranks from 1, ties by ad id."""
    views = valid_events(ns).where(F.col("event_type") == "view")
    counts = views.groupBy("ad_id").agg(F.count(F.lit(1)).alias("views_approx"))
    top = counts.orderBy(F.col("views_approx").desc(), F.col("ad_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("views_approx").desc(), F.col("ad_id"))).cast("int")
    return top.select(rank.alias("rank"), "ad_id", "views_approx")


def event_lag_quantiles(ns: Namespace, accuracy: int = 10_000) -> DataFrame:
    """Per ad-event stream: median, 90th and 99th percentile of write lag
    (txid minus event time, ms), by a mergeable quantile sketch with rank
    error about ``1 / accuracy``."""
    ev = valid_events(ns).withColumn("lag", F.col("txid") - F.col("event_ms"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        ev.groupBy("stream")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("stream", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


def late_event_report(ns: Namespace, late_ms: int = 60_000) -> DataFrame:
    ev = valid_events(ns).withColumn("lateness", F.col("txid") - F.col("event_ms"))
    hour = F.timestamp_millis(F.col("txid") - F.pmod("txid", F.lit(3_600_000)))
    return ev.groupBy("stream", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("lateness") > late_ms, 1)).alias("late"),
        F.max("lateness").alias("max_lateness_ms"),
    )


def dedup_resent(records: DataFrame) -> DataFrame:
    """Collapse byte-identical payloads within a stream: the earliest record
    (smallest pos) of each group and the group's size. A group with a huge
    number of copies is still combined map-side."""
    return (
        records.groupBy("stream", "payload")
        .agg(F.min("pos").alias("pos"), F.min_by("txid", "pos").alias("txid"), F.count(F.lit(1)).alias("copies"))
        .select("stream", "pos", "txid", "copies", "payload")
    )


def format_events(ns: Namespace) -> DataFrame:
    """Valid events with a string ``ip_address`` re-rendered as canonical text."""
    ev = valid_events(ns).where(F.col("ip_address").isNotNull())
    text = canonical_event_text("user_id", "page_id", "ad_id", "ad_type", "event_type", "event_ms", "ip_address")
    return ev.select("stream", "pos", text.alias("text"))


def window_views(events: DataFrame, lookup: DataFrame, width_ms: int = 10_000) -> DataFrame:
    """Views per campaign and fixed event-time window, from parsed events
    (works on a batch or a streaming DataFrame). An event counts when its
    payload is a JSON object with ``event_type`` exactly "view", a digit
    event time and an ad that maps to a campaign; other fields may be
    missing."""
    parsed = F.col("reason").isNull() | (F.col("reason") == "missing_field")
    keep = parsed & (F.col("event_type") == "view") & F.col("event_ms").isNotNull()
    views = events.where(keep).join(lookup, "ad_id")
    # Windows are aligned to the epoch, so each starts at a multiple of the
    # width. Grouping on window() lets a streaming watermark, when one is set
    # on event_time, drop the state of finished windows.
    window = F.window("event_time", f"{width_ms} milliseconds")
    counts = views.groupBy("campaign_id", window.alias("_w")).agg(F.count(F.lit(1)).alias("views"))
    return counts.select("campaign_id", F.col("_w.start").alias("window_start"), "views")


def credited_clicks(ns: Namespace) -> DataFrame:
    """Each purchase with the latest earlier click of the same user on an ad of the same campaign.

    An as-of join: purchases and clicks of a user and campaign are put in order
    of event time together, and a purchase takes the last click before its own
    time. The order is cut into blocks across users, so a busy user's events
    are spread over many tasks. Of several clicks at that time, the first by
    stream and position counts. Purchases of ads without a campaign have no
    click."""
    lookup = checked_broadcast(ad_campaigns(ns.campaign_ads()))
    records = ns.records().where(F.col("stream").startswith(AD_EVENT_PREFIX))
    events = ingest(records).where(F.col("valid") & F.col("event_type").isin("purchase", "click"))
    # Copies collapse after parsing, without their payloads. Later steps read the events several times.
    events = events.select("stream", "pos", "user_id", "ad_id", "event_type", "event_time", "event_ms").distinct()
    events = cut_lineage(events.join(lookup, "ad_id", "left"))
    is_click = F.col("event_type") == "click"
    click = F.struct("stream", "pos", "ad_id", "event_time")
    keys = ["user_id", "campaign_id", "event_ms"]
    clicks = events.where(is_click & F.col("campaign_id").isNotNull()).groupBy(*keys).agg(F.min(click).alias("_click"))
    purchases = events.where(~is_click).select(*keys, "stream", "pos", F.col("event_time").alias("purchase_time"))
    joined = purchases.unionByName(clicks, allowMissingColumns=True).withColumn("_later", F.col("stream").isNull())
    # At the same time, purchases come first: they don't count a click of that time.
    joined = with_last_before(joined, ["user_id", "campaign_id"], ["event_ms", "_later"], "_click", "_last")
    joined = joined.where(~F.col("_later"))
    names = {"stream": "click_stream", "pos": "click_pos", "ad_id": "click_ad_id", "event_time": "click_time"}
    return joined.select(
        "stream", "pos", "user_id", "campaign_id", "purchase_time", *(F.col("_last")[a].alias(b) for a, b in names.items())
    )
