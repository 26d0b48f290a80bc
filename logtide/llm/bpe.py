"""Exact byte-pair encoding of whole texts, word by word.

A tokenizer file (the JSON of the ``tokenizers`` library) is read as data: its
vocabulary and merge rules. A text is cut at white space into words, which
never share a token, and each different word is encoded once. Merging runs
over a block of words at a time: in every round each word takes its
best-ranked pair, so all words of the block shrink by one token together.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# Python's \s also matches these four separators; tokenizer files keep them as text.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACED_WORD = re.compile(r" ?\S+|\s+(?!\S)|\s+")
BYTE_LEVEL_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PAD_SYMBOL = 512
NO_PAIR = np.iinfo(np.int32).max
# Ids stay below 2**31, so these four bytes never occur inside a run of them.
WORD_END = b"\xff\xff\xff\xff"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte:
    itself where printable, else the next one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


class Merger:
    """Merge rules of one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_characters()
        self.size = max(vocab.values()) + 2
        pad = self.size - 1
        # Symbols 0-255 are bytes inside a word, 256-511 its last byte.
        self.symbol_ids = np.array([vocab.get(c, pad) for c in letters] + [vocab[c + suffix] for c in letters] + [pad])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        left, right, self.merged = (
            np.array([vocab[x] for x in part])
            for part in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.first_ranks = self.ranks(
            np.repeat(self.symbol_ids, PAD_SYMBOL + 1), np.tile(self.symbol_ids, PAD_SYMBOL + 1)
        ).reshape(PAD_SYMBOL + 1, PAD_SYMBOL + 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_PAIR).astype(np.int32)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (not empty), as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(words):
            width = int(lengths[order[start]]) * 3 // 2 + 2
            end = min(int(np.searchsorted(lengths[order], width, "right")), start + max(1, (1 << 20) // width))
            self._merge_block(words, lengths, order[start:end], out)
            start = end
        return out

    def _merge_block(self, words: list[bytes], lengths: np.ndarray, rows: np.ndarray, out: list[bytes]) -> None:
        lengths = lengths[rows]
        width = int(lengths.max())
        text = b"".join([words[i].ljust(width, b"\0") for i in rows])
        symbols = np.frombuffer(text, np.uint8).reshape(-1, width).astype(np.int32)
        columns = np.arange(width)
        symbols[columns >= lengths[:, None]] = PAD_SYMBOL
        symbols[np.arange(len(rows)), lengths - 1] += 256
        ids = self.symbol_ids[symbols].astype(np.int32)
        ranks = np.full((len(rows), width), NO_PAIR, np.int32)
        ranks[:, :-1] = self.first_ranks[symbols[:, :-1], symbols[:, 1:]]
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_PAIR
            if done.any():
                size = 4 * ids.shape[1]
                data = ids[done].astype("<u4").tobytes()
                for k, (row, length) in enumerate(zip(rows[done].tolist(), lengths[done].tolist())):
                    out[row] = data[k * size : k * size + 4 * length]
                more = ~done
                rows, lengths, ids, ranks, at, best = (x[more] for x in (rows, lengths, ids, ranks, at, best))
            if not len(rows):
                return
            every = np.arange(len(rows))
            ids[every, at] = self.merged[best]
            keep = np.arange(ids.shape[1] - 1) <= at[:, None]
            ids = np.where(keep, ids[:, :-1], ids[:, 1:])
            ranks = np.where(keep, ranks[:, :-1], ranks[:, 1:])
            lengths = lengths - 1
            after = np.minimum(at + 1, ids.shape[1] - 1)
            ranks[every, at] = np.where(at + 1 < lengths, self.ranks(ids[every, at], ids[every, after]), NO_PAIR)
            inner = np.flatnonzero(at > 0)
            before = at[inner] - 1
            ranks[inner, before] = self.ranks(ids[inner, before], ids[inner, before + 1])


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Made for the two usual forms of file: byte-level ones that keep white
    space, and lower-casing ones with word ends that drop it. Texts that hold
    the name of a special token, and words over ``long_word`` bytes, go
    through the library itself. ``lexicon`` may look up known words first.
    """

    known_words = 1_000_000
    long_word = 256

    def __init__(self, spec: bytes, lexicon=None):
        parsed = json.loads(spec)
        self.library = Tokenizer.from_str(spec.decode("utf-8"))
        self.library.no_truncation()
        self.library.no_padding()
        self.merger = Merger(parsed)
        self.lexicon = lexicon
        self.special = [token["content"] for token in parsed["added_tokens"]] + list(SEPARATORS)
        self.lower = parsed["normalizer"] is not None
        if self.lower:
            piece = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.split = lambda text: self._lower_case(text).split()
        else:
            piece = BYTE_LEVEL_PIECE
            self.split = SPACED_WORD.findall
        self.pieces = regex.compile(piece).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        texts = list(texts)
        odd = [any(mark in text for mark in self.special) for text in texts]
        words = [[] if skip else self.split(text) for text, skip in zip(texts, odd)]
        if len(self.known) > self.known_words:
            self.known.clear()
        unseen = list(set().union(*words).difference(self.known))
        self.known.update(zip(unseen, self._look_up(unseen)))
        find = self.known.__getitem__
        return [self._by_library(text) if skip else b"".join(map(find, own)) for text, own, skip in zip(texts, words, odd)]

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        if self.lexicon is None:
            return self.merge_words(words)
        found = self.lexicon.find(words)
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(rest, self.merge_words([words[k] for k in rest])):
            found[k] = ids
        return found

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word that :attr:`split` gave, merged from its bytes."""
        if not words:
            return []
        long = {k: self._by_library(word) for k, word in enumerate(words) if len(word) > self.long_word}
        if long:
            words = ["" if k in long else word for k, word in enumerate(words)]
        # A separator stands for the end of each word; no piece holds one.
        end, between = SEPARATORS[0], SEPARATORS[3]
        own_pieces = ([word] if word.removeprefix(" ").isalpha() else self.pieces(word) for word in words)
        parts = between.join([between.join([*own, end]) for own in own_pieces]).split(between)
        unseen = list(set(parts).difference(self.known, (end,)))
        self.known.update(zip(unseen, self.merger.merge([piece.encode() for piece in unseen])))
        self.known[end] = WORD_END
        out = b"".join(map(self.known.__getitem__, parts)).split(WORD_END)[:-1]
        for k, whole in long.items():
            out[k] = whole
        return out

    def _lower_case(self, text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # str.lower() writes a final sigma by its neighbours; tokenizers take each character alone.
        return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


@lru_cache(maxsize=4)
def encoder(spec: bytes) -> Encoder:
    """The encoder of a tokenizer file's content, kept for later batches of the same worker."""
    return Encoder(spec)
