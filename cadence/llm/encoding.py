"""Byte-level BPE on executors: encoding of whole texts by a library, and by prefix tables.

The vocabulary is a rank file: one base64 token and its rank per line.  Texts are cut by the
split pattern and each match is encoded by itself.
"""

from __future__ import annotations

import base64
import functools
import struct
import sys
import weakref
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex

#: The split pattern that belongs to the 50k byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Token pairs whose compatibility a prefix table remembers, and prefixes whose last token it remembers.
PAIRS = 500_000
PREFIXES = 250_000
#: Up to this many bytes, a string's prefixes are looked up when needed, not filled in one by one.
SHORT = 64


def load_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class Memo(dict):
    """``make(key)`` by key, for keys that come again.

    All memos of a Python worker together hold about ``BYTES``.  Beyond that, what was used since the
    last time stays and the rest goes.
    """

    BYTES = 96 << 20
    _all: weakref.WeakSet = weakref.WeakSet()
    _held = 0

    __hash__ = object.__hash__

    def __init__(self, make: Callable):
        super().__init__()
        self._make, self._old = make, {}
        Memo._all.add(self)

    def __missing__(self, key):
        value = self._old.pop(key, None)
        if value is None:
            value = self._make(key)
        Memo._held += 150 + sys.getsizeof(key) + sys.getsizeof(value)
        if Memo._held > Memo.BYTES // 2:
            Memo._held = 0
            for memo in Memo._all:
                memo._old = dict(memo)
                memo.clear()
        self[key] = value
        return value


_kept: dict[tuple, object] = {}


def release_kept() -> None:
    """Free what earlier operators left in this Python worker, for operators that need its memory for data."""
    if _kept:
        _kept.clear()
        Memo._held = 0
        pa.default_memory_pool().release_unused()


def keep_for_worker(make: Callable) -> Callable:
    """Let a Python worker reuse what ``make`` returns until another operator keeps something.

    Workers outlive the operators that they run.  Without this they would hold the tables of them all.
    """

    @functools.wraps(make)
    def get(*args):
        key = (make, *args)
        if key not in _kept:
            release_kept()
            _kept[key] = make(*args)
        return _kept[key]

    return get


@keep_for_worker
def library_encoder(vocabulary: bytes) -> Callable[[str | None], bytes]:
    """Encoder of whole texts to little-endian unsigned 32-bit ids, by the tiktoken library.

    The library is faster than looking up words encoded before, as a corpus has many rare words.
    """
    import tiktoken

    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=load_ranks(vocabulary), special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


class PrefixTable:
    """BPE by dynamic programming over prefixes.

    A token sequence is the BPE encoding of its bytes exactly when every pair of neighbours is
    the encoding of the pair's bytes.  Each prefix of a byte string therefore has one valid last
    token: the one that is compatible with the last token of the prefix before it.  The table
    stores that token per prefix, so bytes can be appended without re-encoding, and an edit
    touches only the entries near it.  Short strings share the entries of their common prefixes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self._valid: dict[tuple[bytes, bytes], bool] = {}
        self._last: dict[bytes, bytes] = {b"": b""}

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest rank, leftmost first, until none can be joined."""
        rank, never = self.ranks.get, 1 << 62
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [rank(data[i : i + 2], never) for i in range(len(data) - 1)]
        while joined and (least := min(joined)) < never:
            at = joined.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(joined):
                joined[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether the two tokens are the encoding of their bytes; ``before`` is empty at the start."""
        fits = self._valid.get((before, token))
        if fits is None:
            if len(self._valid) >= PAIRS:
                self._valid.clear()
            fits = self._valid[before, token] = self._merge(before + token) == ([before, token] if before else [token])
        return fits

    def extend(self, data: bytes, last: list[bytes], upto: int | None = None) -> list[bytes]:
        """Fill ``last``, the last tokens of the prefixes of ``data``, up to prefix ``upto``."""
        for end in range(len(last) + 1, (len(data) if upto is None else upto) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.ranks and self._fits(last[start - 1] if start else b"", token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token ends at byte {end}; the vocabulary lacks single bytes")
        return last

    def edit(self, data: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:end]`` by ``new``; returns the new data and its table.

        Entries before the edit stay.  After it, an entry depends on the bytes and on the entries
        of one longest token before it, so once that many agree with the old table the rest does.
        """
        edited, shift = data[:start] + new + data[end:], len(new) - (end - start)
        table, same = self.extend(edited, last[:start], start + len(new)), 0
        while len(table) < len(edited) and same < self.longest:
            self.extend(edited, table, len(table) + 1)
            same = same + 1 if table[-1] == last[len(table) - 1 - shift] else 0
        return edited, table + last[len(table) - shift :]

    def read(self, last: list[bytes]) -> list[int]:
        """The ids of the encoding, read from the last prefix backwards."""
        ids, end = [], len(last)
        while end:
            ids.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return ids[::-1]

    def last_token(self, data: bytes) -> bytes:
        """The valid last token of a short string; only prefixes that a token leads back to are looked at."""
        found = self._last.get(data)
        if found is None:
            for start in range(max(0, len(data) - self.longest), len(data)):
                found = data[start:]
                if found in self.ranks and self._fits(self.last_token(data[:start]), found):
                    break
            else:
                raise ValueError("no token ends the string; the vocabulary lacks single bytes")
            if len(self._last) >= PREFIXES:
                self._last = {b"": b""}
            self._last[data] = found
        return found

    def encode(self, data: bytes) -> list[int]:
        if len(data) > SHORT:
            return self.read(self.extend(data, []))
        ids = []
        while data:
            token = self.last_token(data)
            ids.append(self.ranks[token])
            data = data[: -len(token)]
        return ids[::-1]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@keep_for_worker
def prefix_encoder(vocabulary: bytes) -> tuple[Callable[[str | None], bytes], PrefixTable]:
    """Encoder as above that fills a prefix table for every distinct match of the split pattern."""
    table = PrefixTable(load_ranks(vocabulary))
    split = regex.compile(PATTERN)
    matches = Memo(lambda match: _as_bytes(table.encode(match.encode("utf-8", "surrogatepass"))))
    return lambda text: b"".join(map(matches.__getitem__, split.findall(text or ""))), table
