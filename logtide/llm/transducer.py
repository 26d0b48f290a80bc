"""A lexicon of words with token ids, as a minimal acyclic automaton.

Words that end alike share their last states. Each transition carries the
number of words that sort before those behind it, so the sum along a word's
path is its rank, which points to its ids. The automaton is a flat file of
32-bit integers that readers map into memory; a block of words walks it
together, one byte a step.
"""

from __future__ import annotations

import numpy as np

HEADER = 5


def compile_lexicon(entries: dict[bytes, bytes]) -> np.ndarray:
    """Compile words with their ids (little-endian unsigned 32-bit) into one array."""
    words = sorted(word for word in entries if word)
    register: dict[tuple, int] = {}
    states: list[tuple] = []  # per state: whether a word ends here, then (byte, target) in order

    def settle(node: list) -> int:
        """The number of the one state that equals ``node``."""
        key = (node[0], *node[1])
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path: list[list] = [[False, []]]  # states of the last word that later words may still extend

    def close(depth: int, word: bytes) -> None:
        while len(path) - 1 > depth:
            node = path.pop()
            path[-1][1].append((word[len(path) - 1], settle(node)))

    last = b""
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared, last)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0, last)
    root = settle(path[0])

    below = np.zeros(len(states), np.int64)  # words that end in or behind a state
    keys, targets, skips = [], [], []
    for state, (final, *moves) in enumerate(states):  # targets are settled before the states that lead to them
        count = int(final)
        for byte, target in moves:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(count)
            count += int(below[target])
        below[state] = count
    finals = [int(state[0]) for state in states]
    starts = np.cumsum([0] + [len(entries[word]) // 4 for word in words])
    ids = np.frombuffer(b"".join(entries[word] for word in words), "<u4")
    header = [root, len(states), len(keys), len(words), len(ids)]
    return np.concatenate([header, finals, keys, targets, skips, starts, ids]).astype("<u4")


class Lexicon:
    """Looks up words in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        root, states, moves, words, ids = map(int, data[:HEADER])
        self.root = root
        at = np.cumsum([HEADER, states, moves, moves, moves, words + 1, ids])
        parts = [data[start:end] for start, end in zip(at, at[1:])]
        self.finals, self.keys, self.targets, self.skips, self.starts, self.ids = parts

    def find(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word, or None for words that the lexicon lacks."""
        out: list[bytes | None] = [None] * len(words)
        if not len(self.keys):
            return out
        data = [word.encode() for word in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        text = np.frombuffer(b"".join(data) or b"\0", np.uint8)
        first = np.cumsum(lengths) - lengths
        rows = np.flatnonzero(lengths)
        state = np.full(len(rows), self.root, np.int64)
        rank = np.zeros(len(rows), np.int64)
        step = 0
        while len(rows):
            key = state << 8 | text[first[rows] + step]
            at = np.minimum(np.searchsorted(self.keys, key.astype(np.uint32)), len(self.keys) - 1)
            found = self.keys[at] == key
            rows, at = rows[found], at[found]
            rank = rank[found] + self.skips[at]
            state = self.targets[at].astype(np.int64)
            step += 1
            ended = lengths[rows] == step
            hit = ended & (self.finals[state] == 1)
            for row, start, end in zip(rows[hit].tolist(), self.starts[rank[hit]].tolist(), self.starts[rank[hit] + 1].tolist()):
                out[row] = self.ids[start:end].tobytes()
            rows, state, rank = rows[~ended], state[~ended], rank[~ended]
        return out
