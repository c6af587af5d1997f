"""Removal of every passage of a fixed number of bytes that occurs more than once.

To compare all windows of ``width`` bytes, equal ones must meet in one task.  The smallest hash of
the ``ANCHOR``-byte strings within a window is its anchor.  It depends on the window alone, and
neighbours mostly share it, so a text falls into stretches with one anchor each.  Stretches whose
anchor occurs once have no repeated window.  Of the others each different one is sent, once, to the
task of its anchor, where the windows' suffixes are sorted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.suffix_sort import repeated_windows
from cadence.sources.storage import new_work_dir

WIDTH = 200
#: Length of the strings that anchors are chosen from, a power of two from 8 on.
ANCHOR = 32
#: Bytes of text handled at once.
BLOCK = 2_000_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: A text is known by its hash and size, a stretch by its anchor and its own hash.
TEXT, STRETCH = ("text_hash", "text_size"), ("anchor", "stretch_hash")
STRETCHES = "text_hash long, text_size int, start int, size int, anchor long, stretch_hash long"


def _slide(extreme: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of every ``span`` neighbours, from running ones of both directions."""
    padded = np.pad(values, (0, -len(values) % span), mode="edge").reshape(-1, span)
    ahead = extreme.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = extreme.accumulate(padded, axis=1).ravel()
    n = len(values) - span + 1
    return extreme(ahead[:n], behind[span - 1 : span - 1 + n])


def _anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window of ``width`` bytes, and anchors that may occur twice in one stretch."""
    size = min(ANCHOR, 1 << (width.bit_length() - 2))
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * SPREAD
    length = 8
    while length < size:
        hashes = (hashes[:-length] ^ (hashes[length:] >> np.uint64(31))) * SPREAD + hashes[length:]
        length *= 2
    hashes ^= hashes >> np.uint64(32)
    span = width - length + 1
    anchors = _slide(np.minimum, hashes, span)
    used = hashes[hashes == _slide(np.maximum, np.pad(anchors, span - 1), span)]
    return anchors, used[1:][used[1:] == used[:-1]]


def _blocks(batch: pd.DataFrame, width: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """The texts of a batch as (row, start, bytes), about ``BLOCK`` bytes at a time; no window is cut."""
    held, size = [], 0
    for row, text in enumerate(batch["text"]):
        data = text.encode("utf-8", "surrogatepass")
        for start in range(0, len(data) - width + 1, BLOCK):
            held.append((row, start, data[start : start + BLOCK + width - 1]))
            size += len(held[-1][2])
            if size >= BLOCK:
                yield held
                held, size = [], 0
    if held:
        yield held


class Stretches:
    """Runs of neighbouring windows with the same anchor, over the texts of a block."""

    def __init__(self, block: list[tuple[int, int, bytes]], width: int):
        self.data = b"".join(part for _, _, part in block)
        anchors, twice = _anchors(self.data, width)
        ends = np.cumsum([len(part) for _, _, part in block])
        begins = np.r_[0, ends[:-1]]
        changes = np.diff(anchors, prepend=~anchors[:1]) != 0
        changes[begins] = changes[ends[:-1] - width + 1] = True
        edges = np.flatnonzero(changes)
        sizes = np.diff(edges, append=len(anchors)) + (width - 1)
        part = np.searchsorted(begins, edges, "right") - 1
        whole = edges + sizes <= ends[part]  # windows across two texts lie in stretches of their own
        self.at, self.sizes, part = edges[whole], sizes[whole], part[whole]
        self.anchors = anchors[self.at]
        #: Two where the anchor may occur again in its stretch, which may so repeat itself.
        self.uses = 1 + np.isin(self.anchors, twice)
        self.rows = np.array([row for row, _, _ in block])[part]
        self.starts = self.at - begins[part] + np.array([start for _, start, _ in block])[part]

    def hashes(self) -> np.ndarray:
        spans = zip(self.at.tolist(), (self.at + self.sizes).tolist(), strict=True)
        return np.fromiter((xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in spans), np.uint64, len(self.at))


def _count_anchors(width: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in _blocks(batch, width):
                found = Stretches(block, width)
                yield pd.DataFrame({"anchor": found.anchors.view(np.int64), "uses": found.uses})

    return count


def _cut_up(width: int):
    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, sizes = batch["text_hash"].to_numpy(), batch["text_size"].to_numpy()
            for block in _blocks(batch, width):
                found = Stretches(block, width)
                yield pd.DataFrame({
                    "text_hash": hashes[found.rows], "text_size": sizes[found.rows], "start": found.starts, "size": found.sizes,
                    "anchor": found.anchors.view(np.int64), "stretch_hash": found.hashes().view(np.int64),
                })

    return cut_up


def _take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the chosen stretches."""
    for batch in batches:
        rows = []
        for text, chosen in zip(batch["text"], batch["chosen"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(c["anchor"], c["stretch_hash"], c["copies"], data[c["start"] : c["start"] + c["size"]]) for c in chosen]
        yield pd.DataFrame(rows, columns=[*STRETCH, "copies", "bytes"])


def _compare(width: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sort the windows of all stretches of the task; the stretches lie one after another in a file."""
        with tempfile.TemporaryFile() as file, tempfile.TemporaryFile() as marks:
            keys, copied, sizes = [], [], []
            for batch in batches:
                keys += zip(batch["anchor"].tolist(), batch["stretch_hash"].tolist(), strict=True)
                copied += (batch["copies"] > 1).tolist()
                sizes += map(len, batch["bytes"])
                file.write(b"".join(batch["bytes"]))
            if not keys:
                return
            file.flush()
            text = np.memmap(file, np.uint8, "r")
            ends = np.cumsum(sizes)
            starts = ends - sizes
            repeated = np.memmap(marks, np.uint8, "w+", shape=text.shape)

            def windows() -> Iterator[np.ndarray]:
                few = max(1, BLOCK // (int(ends[-1]) // len(keys) + 1))
                for at in range(0, len(keys), few):
                    yield np.concatenate([np.arange(s, e - width + 1) for s, e in zip(starts[at : at + few], ends[at : at + few], strict=True)])

            for block in repeated_windows(text, windows(), width):
                repeated[block] = 1
            for at in range(0, len(keys), 10_000):
                rows = []
                for key, copy, start, end in zip(*(x[at : at + 10_000] for x in (keys, copied, starts, ends)), strict=True):
                    n = end - width + 1 - start
                    edges = np.array([0, n]) if copy else np.flatnonzero(np.diff(repeated[start : start + n], prepend=0, append=0))
                    if len(edges):
                        rows.append((*key, edges.astype("<i4").tobytes()))
                yield pd.DataFrame(rows, columns=[*STRETCH, "windows"])

    return compare


def _remove(width: int):
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, stretches_found in zip(texts, found, strict=True):
            data = text.encode("utf-8", "surrogatepass") if text else b""
            if stretches_found is None or not len(stretches_found):
                rows.append((len(data), 0, 0, data))
                continue
            edge = np.zeros(len(data) + 1, np.int32)
            for stretch in stretches_found:
                spans = np.frombuffer(stretch["windows"], "<i4").reshape(-1, 2) + stretch["start"]
                np.add.at(edge, spans[:, 0], 1)
                np.add.at(edge, spans[:, 1] + (width - 1), -1)
            gone = np.cumsum(edge)[:-1] > 0
            spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
            rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return remove


def remove_repeated_bytes(docs: DataFrame, width: int = WIDTH, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``cut``: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    A byte of a text's UTF-8 form is removed when it lies in a string of ``width`` bytes (16 or more)
    that also starts elsewhere, in the same text or another; no occurrence is spared, and what
    counts is the input, not what is left.  ``n_spans`` counts the runs of removed bytes.  Null texts
    count as empty and shorter ones lose nothing.  Rows are told apart by nothing but their text, so
    ids may be missing or repeated, and a repeated row loses all that the strings cover.  An input
    column named ``cut`` is replaced.

    Windows are compared byte by byte; equal texts and stretches are recognised by 96 and 128 bits of hashes.
    """
    if width < 16:
        raise ValueError("windows have at least 16 bytes")
    inputs = docs.drop("cut")
    known = {"text_hash": F.xxhash64(text_col), "text_size": F.octet_length(text_col)}
    texts = inputs.where(F.octet_length(text_col) >= width).select(
        *(value.alias(name) for name, value in known.items()), F.col(text_col).alias("text")
    )
    anchors = texts.mapInPandas(_count_anchors(width), "anchor long, uses long").groupBy("anchor").agg(F.sum("uses").alias("n"))
    # Kept as Parquet, which takes half the room of a checkpoint.
    stored = new_work_dir(docs.sparkSession, "repeated_stretches")
    texts.mapInPandas(_cut_up(width), STRETCHES).join(anchors.where("n > 1"), "anchor", "left_semi").write.parquet(stored)
    shared = docs.sparkSession.read.schema(STRETCHES).parquet(stored)
    chosen = (
        shared.groupBy(*STRETCH).agg(F.min(F.struct(*TEXT, "start", "size")).alias("at"), F.count(F.lit(1)).alias("copies"))
        .groupBy("at.text_hash", "at.text_size").agg(F.collect_list(F.struct("at.start", "at.size", *STRETCH, "copies")).alias("chosen"))
    )
    sent = texts.groupBy(*TEXT).agg(F.first("text").alias("text")).join(chosen, list(TEXT)).select("text", "chosen")
    compared = (
        sent.mapInPandas(_take, "anchor long, stretch_hash long, copies long, bytes binary").repartition("anchor")
        .mapInPandas(_compare(width), "anchor long, stretch_hash long, windows binary")
    )
    repeats = (
        shared.join(compared, list(STRETCH)).groupBy(*TEXT)
        .agg(F.collect_set(F.struct("start", "windows")).alias("found")).select(F.struct(*TEXT, "found").alias("cut"))
    )
    same = (known["text_hash"] == F.col("cut.text_hash")) & (known["text_size"] == F.col("cut.text_size"))
    cut = F.pandas_udf(_remove(width), "n_bytes long, n_removed long, n_spans long, kept binary")
    return inputs.join(repeats, same, "left").withColumn("cut", cut(F.col(text_col), F.col("cut.found")))
