"""Removal of passages that an earlier document already contains.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  The hashes are shuffled by
value, so that one task sees all documents with a given window, and each document learns which
of its windows occur in a document with a smaller id.  Overlapping windows merge into maximal
intervals of words to remove.

Two reductions come before the shuffle: a task sends one window hash once, for the smallest id
that it saw, and it sends the windows of equal texts once.  A passage or a text shared by a
large part of the corpus therefore reaches a task as one entry per sender, not per document.
What a task found goes back packed, one row for each task that collects documents, so that the
rows do not multiply with the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import BATCH_ROWS, split_words

WIDTH = 13
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Windows that a task handles at once, which bounds its memory.
CHUNK = 1_000_000

COLUMNS = ["part", "answered", "ids", "counts", "codes"]
PACKED = "part int, answered boolean, ids binary, counts binary, codes binary"


def window_hashes(words: list[bytes], width: int = WIDTH) -> np.ndarray:
    """The Rabin-Karp hash (modulo 2**64, over hashed words) of every window, by its first word."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - width + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(width if n else 0):
        rolled = rolled * BASE + hashed[k : k + n]
    return rolled


def part_of(codes: np.ndarray, parts: int) -> np.ndarray:
    """The number of the task that compares a window hash, from the hash's top 16 bits."""
    return (((codes >> np.uint64(48)) * np.uint64(parts)) >> np.uint64(16)).astype(np.uint16)


def _later(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code: does a smaller id have it too; and is this the entry to keep for the code."""
    order = np.argsort(codes, kind="stable")
    ordered, owners = codes[order], ids[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(codes) else np.zeros(0, np.int64)
    later, first = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    if len(codes):
        least = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.r_[starts, len(codes)]))
        later[order] = owners > least
        # ids ascend within equal codes wherever the input is in id order
        first[order[starts]] = True
    return later, first


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    return ids[starts], np.diff(np.r_[starts, len(ids)])


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Integers with their lowest bytes first, then the next; small ones leave runs of zeros to compress."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(8, -1).T.tobytes(), "<i8")


def _pack(part: int, answered: bool, ids: np.ndarray, codes: np.ndarray) -> tuple:
    """Entries for one task as a row; ids that ascend are stored as small steps."""
    owners, counts = _runs(ids)
    return part, answered, _to_bytes(np.diff(owners, prepend=0)), _to_bytes(counts), codes.astype("<u8").tobytes()


def _deal(part: np.ndarray, parts: int, ids: np.ndarray, codes: np.ndarray) -> Iterator[tuple]:
    """One row for each task that gets some of the entries."""
    order = np.argsort(part, kind="stable")
    ids, codes = ids[order], codes[order]
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)):
        at = slice(bounds[p], bounds[p + 1])
        yield _pack(int(p), False, ids[at], codes[at])


def _ask(documents: list[tuple[int, list[bytes]]], width: int, parts: int) -> Iterator[tuple]:
    """Rows for one chunk of documents: the questions for each part, and what is known already."""
    documents.sort(key=lambda d: d[0])
    hashes = [window_hashes(words, width) for _, words in documents]
    ids = np.repeat(np.array([d for d, _ in documents], np.int64), [len(h) for h in hashes])
    codes = np.concatenate(hashes)
    later, first = _later(codes, ids)
    if later.any():
        yield _pack(int(codes[0] % np.uint64(parts)), True, ids[later], codes[later])
    ids, codes = ids[first], codes[first]
    yield from _deal(part_of(codes, parts), parts, ids, codes)


def _questions(width: int, parts: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: dict[bytes, int] = {}
        chunk, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.iloc[:, 0].tolist(), batch.iloc[:, 1].tolist(), strict=True):
                words = split_words(text)
                if len(words) < width:
                    continue
                digest = xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))
                if sent.get(digest, doc_id + 1) <= doc_id:
                    continue
                sent[digest] = doc_id
                chunk.append((doc_id, words))
                size += len(words)
                if size >= CHUNK:
                    yield pd.DataFrame(_ask(chunk, width, parts), columns=COLUMNS)
                    chunk, size = [], 0
        if chunk:
            yield pd.DataFrame(_ask(chunk, width, parts), columns=COLUMNS)

    return ask


def _unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids and codes of packed entries."""
    ids = [np.repeat(np.cumsum(_from_bytes(i)), _from_bytes(c)) for i, c in zip(rows.ids, rows.counts, strict=True)]
    return np.concatenate(ids), np.frombuffer(b"".join(rows.codes), "<u8")


def _answers(parts: int):
    def deal(ids: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
        order = np.argsort(ids, kind="stable")
        ids, codes = ids[order], codes[order]
        return pd.DataFrame(_deal(part_of(ids.view(np.uint64) * BASE, parts), parts, ids, codes), columns=COLUMNS)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For one part: the windows of each document that a document with a smaller id has too."""
        asked, found = [], []
        for batch in batches:
            if batch.answered.any():
                yield deal(*_unpack(batch[batch.answered]))
            if not batch.answered.all():
                asked.append(_unpack(batch[~batch.answered]))
        if asked:
            for some in range(8):  # equal codes have equal low bits, so an eighth can be compared by itself
                chosen = [codes % np.uint64(8) == some for _, codes in asked]
                ids, codes = (np.concatenate([a[k][c] for a, c in zip(asked, chosen, strict=True)]) for k in (0, 1))
                later, _ = _later(codes, ids)
                found.append((ids[later], codes[later]))
            yield deal(*(np.concatenate([f[k] for f in found]) for k in (0, 1)))

    return answer


def _by_document(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per document with all windows found for it."""
    found = [_unpack(batch) for batch in batches if len(batch)]
    if not found:
        return
    ids, codes = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    order = np.argsort(ids, kind="stable")
    ids, codes = ids[order], codes[order]
    owners, counts = _runs(ids)
    ends = np.cumsum(counts)
    for at in range(0, len(owners), BATCH_ROWS):
        some = slice(at, at + BATCH_ROWS)
        body = [codes[end - n : end].tobytes() for end, n in zip(ends[some], counts[some], strict=True)]
        yield pd.DataFrame({"doc": owners[some], "codes": body})


def repeated_windows(docs: DataFrame, width: int, parts: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (doc, codes): windows that also start in a document with a smaller id.

    Documents whose whole text equals that of a smaller id may be missing here.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), text_col)
    asked = rows.mapInPandas(_questions(width, parts), PACKED)
    found = asked.repartitionById(parts, F.col("part")).mapInPandas(_answers(parts), PACKED)
    return found.repartitionById(parts, F.col("part")).mapInPandas(_by_document, "doc long, codes binary")


def later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids (doc) of documents whose whole text also belongs to a document with a smaller id."""
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.unhex(F.md5(text_col)).alias("digest")
    )
    first = texts.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    return texts.join(first.where("last > first"), "digest").where("doc > first").select("doc").distinct()


def _cut(width: int):
    def cut(texts: pd.Series, found: pd.Series, copied: pd.Series) -> pd.DataFrame:
        rows = []
        for text, codes, copy in zip(texts, found, copied, strict=True):
            words = split_words(text)
            n = len(words)
            if n >= width and copy:
                words = []
            elif n >= width and codes is not None and len(codes):
                starts = np.isin(window_hashes(words, width), np.frombuffer(b"".join(codes), "<u8"))
                edge = np.zeros(n + 1, np.int64)
                edge[:-width][starts] += 1
                edge[width:][starts] -= 1
                words = [w for w, covered in zip(words, np.cumsum(edge), strict=False) if not covered]
            rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``repeats``: ``n_words``, ``n_removed`` and ``kept``.

    A word is removed when it lies in a window of ``width`` words that also starts in a document
    with a smaller id, so the first document with a passage keeps it.  Repeats within a document
    stay.  ``kept`` is the remaining words joined by single spaces.  Null and short texts lose
    nothing, nor do rows with a null id, which are no source either; rows with equal ids do not
    affect each other.  An input column named ``repeats`` is replaced.

    Windows count as equal when all 64 bits of their hashes are.
    """
    parts = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2**16)
    found = (
        repeated_windows(docs, width, parts, id_col, text_col)
        .select("doc", "codes", F.lit(False).alias("copied"))
        .unionByName(later_copies(docs, id_col, text_col).select("doc", F.lit(None).cast("binary").alias("codes"), F.lit(True).alias("copied")))
        .groupBy("doc")
        .agg(F.collect_list("codes").alias("codes"), F.max("copied").alias("copied"))
        .select(F.struct("doc", "codes", "copied").alias("repeats"))
    )
    # Spark copies deterministic functions into filters on their results, and would cut every text twice.
    cut = F.pandas_udf(_cut(width), "n_words long, n_removed long, kept string").asNondeterministic()
    inputs = docs.drop("repeats")
    joined = inputs.join(found, inputs[id_col].cast("long") == found["repeats.doc"], "left")
    copied = F.coalesce(F.col("repeats.copied"), F.lit(False))
    return joined.withColumn("repeats", cut(inputs[text_col], F.col("repeats.codes"), copied))
