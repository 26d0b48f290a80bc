"""Which fields the JSON payloads of each stream have, to find changes of format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import is_well_formed_utf8
from logtide.sources.namespace import Namespace

JSON_TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


class _Pairs(tuple):
    """An object as its keys and values, repeated keys included."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers need no value here, and some have too many digits for one.
_read = json.JSONDecoder(object_pairs_hook=_Pairs, parse_int=len, parse_float=len, parse_constant=_refuse).decode


def typed_fields(text: str) -> list[tuple[str, str]] | None:
    """Each top-level key of a JSON object with each type it has there, or None if ``text`` is not one JSON object."""
    try:
        value = _read(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, _Pairs):
        return None
    return sorted({(key, "object" if isinstance(one, _Pairs) else JSON_TYPES[type(one)]) for key, one in value})


def field_profile(ns: Namespace) -> DataFrame:
    """Per stream, top-level field and JSON type: the records with it, the first and last of them, and all JSON records.

    A record counts if its payload is well-formed UTF-8 and one JSON object with nothing but white space around it. A key
    that an object repeats counts once for each type that it has there. Objects nested some thousand levels deep don't
    count. Spark's own JSON functions refuse repeated keys or forget the types, so payloads are read in Python, and only
    their fields are shuffled."""
    kind = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [found and [dict(zip(("field", "json_type"), one)) for one in found] for found in map(typed_fields, batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("stream"), batch.column("pos"), pa.array(fields, kind)], ["stream", "pos", "fields"])

    texts = ns.records().where(is_well_formed_utf8("payload")).select("stream", "pos", F.col("payload").cast("string").alias("text"))
    found = texts.mapInArrow(read, "stream string, pos long, fields array<struct<field: string, json_type: string>>")
    objects = found.where(F.col("fields").isNotNull()).distinct()
    # The row without a field, which every object has, counts the objects.
    fields = objects.select("stream", "pos", F.explode(F.concat("fields", F.array(F.lit(None)))).alias("one"))
    counts = fields.groupBy("stream", "one").agg(
        F.count(F.lit(1)).alias("records"), F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos")
    )
    totals = counts.where(F.col("one").isNull()).select("stream", F.col("records").alias("objects"))
    counts = counts.where(F.col("one").isNotNull()).join(totals, "stream")
    return counts.select("stream", "one.field", "one.json_type", "records", "first_pos", "last_pos", "objects")
