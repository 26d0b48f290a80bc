"""logtide: analytics over append-only log streams, on Spark DataFrames.

A namespace is a set of named, ordered, append-only streams of records
``(pos, txid, payload, stream)``. The package reads a namespace whole, by
stream, by txid or by position range; follows it with Structured Streaming;
appends records with dense or time-based txids; and counts records,
payloads and words in batch or per micro-batch. Ad-event streams are parsed,
deduplicated and rolled up per campaign.

Modules:

* ``logtide.sources``   -- the namespace tables and uploaded text files
* ``logtide.functions`` -- column expressions (decoding, tokens, JSON, ids)
* ``logtide.operators`` -- DataFrame-to-DataFrame building blocks
* ``logtide.sinks``     -- appends, exports and published tables
* ``logtide.streaming`` -- tails and per-batch jobs on Structured Streaming
* ``logtide.plans``     -- the named queries, each ``(spark, tables_dir)``
"""

from logtide.session import get_session

__all__ = ["get_session"]
