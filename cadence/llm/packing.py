"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are encoded and cut where they exceed a sequence.  The pieces, now a few numbers
each, are dealt into blocks by hash, and each block is packed by itself: pieces in order of
decreasing length go where the squared numbers of open sequences per remaining gap sum to the
least.  The number of blocks follows the number of documents, so a block always fits in a task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.encoding import library_encoder
from cadence.llm.vocabulary import Vocabulary

SIZE = 1024
END_ID = 2
#: Documents per block; larger blocks waste less and take longer in one task.
BLOCK_DOCUMENTS = 50_000

PIECES = "piece int, start long, length long, ids_crc32 long"


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, by the sum-of-squares rule.

    Of the gaps that a piece fits into, the one is chosen after which the squared counts of open
    sequences per gap sum to the least; the tightest gap wins ties.  A new sequence is opened only
    when nothing fits.  Equal lengths are taken in input order.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    counts = np.zeros(size + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = counts[length:size]
        if fitting.any():
            growth = 2 * (counts[: size - length] - fitting) + 2
            growth[0] -= 1  # a full sequence is no longer open
            growth[fitting == 0] = np.iinfo(np.int64).max
            rest = int(growth.argmin())
            at = open_by_gap[rest + length].pop()
            counts[rest + length] -= 1
        else:
            rest, at, used = size - length, used, used + 1
        sequence[i], offset[i] = at, size - rest - length
        if rest:
            open_by_gap[rest].append(at)
            counts[rest] += 1
    return sequence, offset


def cut_points(total: int, size: int) -> list[int]:
    """Starts of the pieces of a document, and its end: whole sequences after a shorter first piece."""
    first = total % size or min(size, total)
    return [0, *range(first, total + 1, size)]


def _pieces(vocabulary: Vocabulary, size: int, end_id: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = library_encoder(vocabulary.read()), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                ids = encode(text) + end
                starts = cut_points(len(ids) // 4, size)
                for piece, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return cut


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    size: int = SIZE,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is the ids of its text followed by ``end_id``; a null text is empty.  Only
    documents over ``size`` ids are cut.  Every row of ``docs`` is packed, repeats included.
    ``sequence_id`` is unique but not gapless.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(id_col, text_col).mapInPandas(_pieces(vocabulary, size, end_id), f"id {kind}, {PIECES}")
    blocks = max(1, -(-docs.count() // BLOCK_DOCUMENTS))

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "id", "piece"], ascending=[False, True, True])
        sequence, offset = pack(block.length.to_numpy(), size)
        return block.assign(sequence_id=(block.block.to_numpy() << 40) + sequence, offset=offset).drop(columns="block")

    return (
        pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(place, f"id {kind}, {PIECES}, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )
