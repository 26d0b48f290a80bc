"""Session partials merge exactly: events cut into arbitrary chunks (as
tasks and micro-batches would see them), reduced to bucket partials and
merged, give the same sessions as sorting all events and splitting at gaps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from logtide.streaming.stateful import _bucket_partials, merge_sessions

GAP = 100


def brute_sessions(ms: list[int], views: list[int]) -> list[tuple[int, int, int, int]]:
    order = sorted(range(len(ms)), key=lambda i: ms[i])
    out = []
    for i in order:
        if out and ms[i] - out[-1][1] <= GAP:
            s, _, n, v = out[-1]
            out[-1] = (s, ms[i], n + 1, v + views[i])
        else:
            out.append((ms[i], ms[i], 1, views[i]))
    return out


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2000), st.booleans()), min_size=1, max_size=80),
    st.lists(st.integers(1, 20), min_size=1, max_size=10),
)
def test_chunked_partials_merge_to_brute_sessions(events, cuts):
    ms = [e[0] for e in events]
    views = [int(e[1]) for e in events]
    frame = pd.DataFrame({"user_id": "u", "event_ms": np.array(ms, dtype=np.int64), "is_view": [bool(v) for v in views]})
    chunks, start = [], 0
    for c in cuts * (len(ms) // sum(cuts) + 1):
        if start >= len(ms):
            break
        chunks.append(frame.iloc[start : start + c])
        start += c
    state = np.empty((0, 4), dtype=np.int64)
    for chunk in chunks:
        parts = list(_bucket_partials(GAP)(iter([chunk])))
        rows = np.vstack([p[["start_ms", "end_ms", "n_events", "views"]].to_numpy(dtype=np.int64) for p in parts])
        state = merge_sessions(np.vstack([state, rows]), GAP)
    assert [tuple(int(x) for x in r) for r in state] == brute_sessions(ms, views)
