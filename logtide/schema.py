"""Schemas of the namespace tables.

A record is ``(pos, txid, payload, stream)``: ``(stream, pos)`` names it,
``pos`` grows in append order within a stream, ``txid`` is chosen by the
writer. ``stream`` is always the last column, so that folders partitioned by
stream read back with the same column order as flat files.
"""

from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("txid", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("stream", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TRUNCATION_SCHEMA = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("truncate_txid", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("reader", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("last_pos", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

CAMPAIGN_ADS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("charset", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("score", T.IntegerType()),
    ]
)

# Stream-name families: what each family's txid means.
AD_EVENT_PREFIX = "adevents-"
CONSOLE_PREFIX = "console-"
FILECOPY_PREFIX = "filecopy-"
TEXT_PREFIXES = (CONSOLE_PREFIX, FILECOPY_PREFIX)
EPOCH_MS_PREFIXES = (AD_EVENT_PREFIX, FILECOPY_PREFIX)
