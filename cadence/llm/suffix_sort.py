"""Sorting suffixes by their first bytes, in memory or through files on the task's disk."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

#: Suffixes that are sorted in memory at once.
HELD = 2_000_000


class _Suffixes:
    """Positions of suffixes that share a prefix of ``common`` bytes, kept in a file."""

    def __init__(self, common: int):
        self.common, self.size, self._file = common, 0, tempfile.TemporaryFile()

    def add(self, positions: np.ndarray) -> None:
        self._file.write(positions.astype(np.int64).tobytes())
        self.size += len(positions)

    def blocks(self) -> Iterator[np.ndarray]:
        self._file.seek(0)
        while block := self._file.read(8 * HELD):
            yield np.frombuffer(block, np.int64)


def _sort_held(text: np.ndarray, positions: np.ndarray, common: int, width: int) -> np.ndarray:
    """The positions whose ``width`` bytes occur at another one too; they share ``common`` bytes already.

    All groups with a common prefix are compared eight bytes further at a time.  Only groups that
    differ there are sorted, and suffixes left alone drop out.
    """
    eights = np.ndarray(max(len(text) - 7, 0), "<u8", text, strides=(1,))
    heads = np.zeros(len(positions), bool)
    heads[:1] = True
    while len(positions):
        starts = np.flatnonzero(heads)
        sizes = np.diff(starts, append=len(positions))
        if (sizes == 1).any():
            shared = np.repeat(sizes > 1, sizes)
            positions, heads = positions[shared], heads[shared]
            continue
        if common >= width:
            break
        common = min(common + 8, width)
        following = eights[positions + (common - 8)]
        differs = np.logical_or.reduceat(following != np.repeat(following[starts], sizes), starts)
        if differs.any():
            group = np.repeat(np.arange(len(starts)), sizes)
            mixed = np.flatnonzero(differs[group])
            order = mixed[np.lexsort((following[mixed], group[mixed]))]
            positions[mixed], following[mixed] = positions[order], following[order]
            heads[1:] |= following[1:] != following[:-1]
    return positions


def repeated_windows(text: np.ndarray, positions: Iterator[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """The positions, in blocks, whose ``width`` bytes of ``text`` occur at more than one of them.

    Sets of suffixes wait in a queue on disk together with the length of their common prefix.  One
    that is too large for memory is dealt by its next byte into sets with a longer prefix.
    """
    first = _Suffixes(0)
    for block in positions:
        first.add(block)
    waiting = [first]
    while waiting:
        suffixes = waiting.pop()
        if suffixes.size <= HELD or suffixes.common >= width:
            for block in suffixes.blocks():
                yield block if suffixes.common >= width else _sort_held(text, block.copy(), suffixes.common, width)
            continue
        dealt: dict[int, _Suffixes] = {}
        for block in suffixes.blocks():
            following = text[block + suffixes.common]
            order = np.argsort(following, kind="stable")
            values, starts = np.unique(following[order], return_index=True)
            for value, part in zip(values.tolist(), np.split(block[order], starts[1:]), strict=True):
                dealt.setdefault(value, _Suffixes(suffixes.common + 1)).add(part)
        waiting += [part for part in dealt.values() if part.size > 1]
