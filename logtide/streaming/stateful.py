"""Custom stateful streaming operators (``applyInPandasWithState``).

Both operators keep small per-key state in the streaming state store, so a
restarted query resumes with exactly the state of its last committed
micro-batch.

* :func:`mark_resends` tells for each record whether the same payload was
  appended to the same stream shortly before it. State per ``(stream, payload
  bucket)`` holds the records of the last ``window_ms`` before its newest ones.
* :func:`sessionize` groups each user's events into sessions split by
  inactivity gaps. State per user is that user's sessions; an event however
  late joins (or bridges) the sessions its event time touches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RESEND_OUTPUT = "stream string, pos bigint, txid bigint, resend boolean"
RESEND_STATE = "seen binary"

SESSION_OUTPUT = "user_id string, start_ms bigint, end_ms bigint, n_events bigint, views bigint"
SESSION_STATE = "sessions binary"

# The state functions need only numpy and pandas on the executors; shipping
# them by value spares installing this package on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pack_seen(seen: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(seen, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack_seen(blob: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(blob).read_all().to_pandas()


#: How many of a key's newest records say what time it is in the log. Fewer than half with a wrong txid don't matter.
CLOCK_RECORDS = 99


def _resend_step(window_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)[["digest", "pos", "txid"]].drop_duplicates("pos")
        rows["told"] = -1  # what was said of the record before: nothing, 0 or 1 for a resend
        if state.exists:
            seen = _unpack_seen(state.get[0])
            rows = pd.concat([seen, rows[~rows["pos"].isin(seen["pos"])]], ignore_index=True)
        rows = rows.sort_values(["digest", "pos"])

        # Largest txid among the records of the same payload at smaller positions.
        same = rows["digest"]
        earlier = rows.groupby(same, sort=False)["txid"].cummax().groupby(same, sort=False).shift()
        resend = ((earlier >= rows["txid"] - window_ms) | (rows["told"] == 1)).astype(np.int64)
        changed = rows[resend != rows["told"]]
        rows["told"] = resend
        now = rows.nlargest(CLOCK_RECORDS, "pos")["txid"].median()
        state.update((_pack_seen(rows[rows["txid"] >= now - window_ms]),))
        if len(changed):
            told = resend[changed.index] == 1
            yield pd.DataFrame({"stream": key[0], "pos": changed["pos"], "txid": changed["txid"], "resend": told})

    return step


def mark_resends(records: DataFrame, window_ms: int = 600_000, buckets: int = 64) -> DataFrame:
    """Tell for records (a stream of ``stream, pos, txid, payload``) whether they are resends.

    A record is a resend when an earlier record of its stream (smaller
    ``pos``) has a byte-equal payload and a txid of at least its own txid
    minus ``window_ms``. Txids are epoch milliseconds.

    Each record gives a row when it is first read. If its original is only read
    later, a second row corrects the first: a record is a resend if any row
    says so. That also holds for copies of a record (rows equal in ``(stream,
    pos)``), however far apart they arrive.

    State is keyed by stream and a bucket of the payload's SHA-256 digest, so a
    hot stream spreads over ``buckets`` keys. It holds the records of the last
    ``window_ms`` before the median txid of the key's newest records, so one
    txid that lies far ahead doesn't empty it. A record that is read after the
    log has moved on by more than that is compared with what is still held."""
    keyed = records.select(
        "stream",
        F.pmod(F.xxhash64("payload"), F.lit(buckets)).alias("bucket"),
        "pos",
        "txid",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
    )
    return keyed.groupBy("stream", "bucket").applyInPandasWithState(
        _resend_step(window_ms), RESEND_OUTPUT, RESEND_STATE, "update", GroupStateTimeout.NoTimeout
    )


def _sessions_from_state(state: GroupState) -> np.ndarray:
    if not state.exists:
        return np.empty((0, 4), dtype=np.int64)
    return np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 4)


def merge_sessions(intervals: np.ndarray, gap_ms: int) -> np.ndarray:
    """Merge ``[start, end, n, views]`` rows whose activity is connected:
    sorted by start, a row joins the open session when it starts at most
    ``gap_ms`` after the latest end so far."""
    if len(intervals) == 0:
        return intervals
    iv = intervals[np.argsort(intervals[:, 0], kind="stable")]
    reach = np.maximum.accumulate(iv[:, 1])
    new = np.empty(len(iv), dtype=bool)
    new[0] = True
    new[1:] = iv[1:, 0] - reach[:-1] > gap_ms
    sid = np.cumsum(new) - 1
    out = np.zeros((sid[-1] + 1, 4), dtype=np.int64)
    out[:, 0] = iv[new, 0]
    np.maximum.at(out[:, 1], sid, iv[:, 1])
    np.add.at(out[:, 2], sid, iv[:, 2])
    np.add.at(out[:, 3], sid, iv[:, 3])
    return out


PARTIAL_SCHEMA = "user_id string, start_ms bigint, end_ms bigint, n_events bigint, views bigint"


def _bucket_partials(gap_ms: int):
    """Reduce events to partial sessions per user and gap-wide bucket of
    event time. Any two events in one bucket are at most ``gap_ms - 1``
    apart, so each bucket's events belong to one session whatever else
    arrives; partials from any tasks and batches merge exactly."""

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            g = pd.DataFrame(
                {
                    "user_id": b["user_id"],
                    "bucket": b["event_ms"].to_numpy(dtype=np.int64) // gap_ms,
                    "ms": b["event_ms"].to_numpy(dtype=np.int64),
                    "view": b["is_view"].to_numpy(dtype=np.int64),
                }
            )
            agg = g.groupby(["user_id", "bucket"], sort=False).agg(
                start_ms=("ms", "min"), end_ms=("ms", "max"), n_events=("ms", "size"), views=("view", "sum")
            )
            yield agg.reset_index()[["user_id", "start_ms", "end_ms", "n_events", "views"]]

    return reduce_batches


def _session_step(gap_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [b[["start_ms", "end_ms", "n_events", "views"]].to_numpy(dtype=np.int64) for b in batches]
        if not parts:
            return
        sessions = merge_sessions(np.vstack([_sessions_from_state(state), *parts]), gap_ms)
        state.update((sessions.tobytes(),))
        yield pd.DataFrame(
            {
                "user_id": key[0],
                "start_ms": sessions[:, 0],
                "end_ms": sessions[:, 1],
                "n_events": sessions[:, 2],
                "views": sessions[:, 3],
            }
        )

    return step


def sessionize(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Per user, sessions of events (a stream of ``user_id, event_ms,
    is_view``) where a session ends after more than ``gap_ms`` without an
    event. Each micro-batch emits the complete current session list of
    every user it touched; the newest list per user is the result.

    Events are first reduced, where they are read and before any shuffle,
    to partial sessions per user and gap-wide time bucket, so a user with a
    large share of the events sends a few partials per task to the state
    step instead of every event.
    """
    partials = events.select(
        "user_id", "event_ms", F.col("is_view").cast("boolean").alias("is_view")
    ).mapInPandas(_bucket_partials(gap_ms), PARTIAL_SCHEMA)
    return partials.groupBy("user_id").applyInPandasWithState(
        _session_step(gap_ms), SESSION_OUTPUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )
