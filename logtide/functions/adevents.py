"""Ad-event JSON: validation, typed fields and the canonical text form.

An ad event is a JSON object with string fields ``user_id``, ``page_id``,
``ad_id``, ``ad_type``, ``event_type``, ``ip_address`` and ``event_time``
(epoch milliseconds up to the year 9999, as a string of digits or a bare
integer; a larger number is no time that a timestamp can hold). Parsing goes
through Spark's VARIANT type, which keeps the JSON type of every value, so a
number is never mistaken for a string.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, is_well_formed_utf8

REQUIRED_STRING_FIELDS = ("user_id", "page_id", "ad_id", "ad_type", "event_type")
STRING_FIELDS = REQUIRED_STRING_FIELDS + ("ip_address",)

# Field order of the canonical event text the load generator writes.
CANONICAL_FIELD_ORDER = ("user_id", "page_id", "ad_id", "ad_type", "event_type", "event_time", "ip_address")

# Values the load generator draws from.
AD_TYPES = ("banner", "modal", "sponsored-search", "mail", "mobile")
EVENT_TYPES = ("view", "click", "purchase")

# 9999-12-31 23:59:59.999 UTC, where the range of timestamps ends.
LAST_EVENT_MS = 253_402_300_799_999

_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _type_of(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _field_texts(text: Column, v: Column) -> Column:
    """Struct of each field's value as text; null unless the record, parsed as ``v``, is a JSON object.

    One pass over the text gives all of them, for much less than taking them out of ``v`` one by one. A number is text here
    too, so whether a value is a string is left to ``v``."""
    # A JSON text whose first non-blank character is "{" is an object when
    # it parses at all.
    is_object = text.rlike(r"\A[ \t\r\n]*\{") & v.isNotNull()
    return F.when(is_object, F.from_json(text, ", ".join(f"{name} string" for name in (*STRING_FIELDS, "event_time"))))


def _event_number(text: Column, v: Column, event_time: Column) -> Column:
    """The event time as a number, from its own text and the record's; null when it isn't a whole number."""
    whole = text.rlike(r'"event_time"[ \t\r\n]*:[ \t\r\n]*[0-9]+[ \t\r\n]*[,}]')
    et_type = _type_of(v, "event_time")
    return (
        F.when((et_type == "STRING") & event_time.rlike(r"\A[0-9]+\z"), event_time.try_cast("bigint"))
        .when(whole & et_type.isin(*_INTEGRAL_TYPES), F.try_variant_get(v, "$.event_time", "bigint"))
        .when(whole & et_type.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.try_variant_get(v, "$.event_time", "bigint"))
    )


def parse_one_value(text: str) -> Column:
    """The JSON value that ``text`` (a column) consists of, or null.

    The parser stops after the first value and ignores what follows. So the
    text is parsed as the first element of an array with its own hash as the
    second, which only stands there if nothing else follows the value. An
    object that repeats a key is no valid JSON here."""
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(pair, "$[1]", "bigint") == mark
    return F.when(alone, F.variant_get(pair, "$[0]", "variant"))


def evaluated_here(c: Column) -> Column:
    """``c`` unchanged, but pinned to the projection that computes it.

    The optimizer copies a projected expression into every filter it pushes
    below that projection (``valid``, join keys such as ``ad_id`` not null),
    so an expensive parse would run once per filter plus once for the
    output. A guard that is always true but not deterministic stops that
    pushdown, and the parse runs once per record.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def parse_ad_events(records: DataFrame) -> DataFrame:
    """Parse ad-event records into typed columns with a validity verdict.

    Input: rows with ``stream, pos, txid, payload``. Output adds the six
    string fields exactly as in the JSON (null when absent or not a string),
    ``event_time`` as a UTC timestamp, ``event_ms`` as epoch ms, ``valid``
    and ``reason``: ``bad_utf8``, ``bad_json`` or ``missing_field``, the
    first failing check, or null when valid.

    Each record is decoded and parsed once: the text, the parsed JSON and
    what is taken from them are separate projections, pinned with
    :func:`evaluated_here` where they are expensive, so filters on the
    fields run on the result. Each projection is also short enough for the
    JVM to compile.
    """
    text = F.when(is_well_formed_utf8("payload"), decode_utf8("payload"))
    t, v, texts, number, fields = (F.col(name) for name in ("_t", "_v", "_texts", "_number", "_fields"))
    df = records.withColumn("_t", text).withColumn("_v", evaluated_here(parse_one_value("_t")))
    df = df.withColumn("_texts", evaluated_here(_field_texts(t, v)))
    df = df.withColumn("_number", evaluated_here(_event_number(t, v, texts["event_time"])))
    strings = [F.when(_type_of(v, name) == "STRING", texts[name]).alias(name) for name in STRING_FIELDS]
    event_ms = F.when(number.between(0, LAST_EVENT_MS), number).alias("event_ms")
    df = df.withColumn("_fields", evaluated_here(F.struct(*strings, event_ms)))
    complete = reduce(and_, [fields[name].isNotNull() for name in (*REQUIRED_STRING_FIELDS, "event_ms")])
    reason = (
        F.when(t.isNull(), F.lit("bad_utf8"))
        .when(texts.isNull(), F.lit("bad_json"))
        .when(~complete, F.lit("missing_field"))
    )
    out = df.select(
        *[c for c in records.columns],
        *[fields[name].alias(name) for name in (*STRING_FIELDS, "event_ms")],
        reason.alias("reason"),
    )
    return out.withColumn("valid", F.col("reason").isNull()).withColumn(
        "event_time", F.timestamp_millis(F.col("event_ms"))
    )


def canonical_event_text(
    user_id, page_id, ad_id, ad_type, event_type, event_ms, ip_address
) -> Column:
    """The generator's seven-field text: fixed key order, one space after
    each colon and comma, every value quoted, no escaping."""
    template = "{" + ", ".join(f'"{k}": "%s"' for k in CANONICAL_FIELD_ORDER) + "}"
    args = [F.col(a) if isinstance(a, str) else a for a in (user_id, page_id, ad_id, ad_type, event_type, event_ms, ip_address)]
    args[5] = args[5].cast("string")
    return F.format_string(template, *args)
