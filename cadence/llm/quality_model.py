"""A document quality classifier that needs no labelled documents.

Overlapping heuristics vote on every document or abstain.  Expectation-maximisation over the
counts of all vote patterns estimates how accurate each heuristic is, and so the probability
that a document with a given pattern is good.  These probabilities are the training labels of a
linear scorer over hashed words and word shapes, which also judges documents on which the
heuristics abstain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.encoding import Memo, keep_for_worker
from cadence.llm.text import split_words

#: Expected number of documents that the linear scorer is fitted on.
TRAIN_DOCUMENTS = 5_000
BUCKETS = 1 << 16
#: Feature of the words that repeat the word before them; it is 1 from a tenth of the text on.
ECHO = BUCKETS

SYMBOL, CAPITAL, FUNCTION, ORDINARY = 1, 2, 4, 8
FUNCTION_WORDS = frozenset(
    b"the and of to in that is for with was a on der die und das den von mit ist ein zu le la les et des une est que "
    b"pour dans el los las y en de un una por con".split()
)
SYMBOLS = b"#*$%&|<>"
#: Classes of bytes in a word's shape: capitals, other letters (all of non-ASCII text) and digits.
SHAPES = bytes(
    ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c > 127 else ord("0") if 48 <= c <= 57 else c
    for c in range(256)
)
RUN = re.compile(rb"(.)\1+", re.DOTALL)
ORDINARY_SHAPE = re.compile(rb"(A?a?|0)[.,;:!?)]?\Z")

#: Per labeller the share of words that it looks at, above which it votes bad, and the share
#: below which it votes good, if it ever does; otherwise it abstains.
LABELLERS = (
    ("symbols in them", 0.05, None),
    ("all capitals", 0.05, None),
    ("equal to the word before", 0.06, None),
    ("equal to both words before", 0.02, 0.01),
    ("not a function word", 0.92, 0.88),
    ("not an ordinary word", 0.10, 0.04),
)

ABSTAIN, BAD, GOOD = 0, 1, 2


def _describe(word: bytes) -> bytes:
    """Hash buckets of a word and of its shape, and its flags, as three 32-bit numbers."""
    low, shape = word.lower(), RUN.sub(rb"\1", word.translate(SHAPES))
    capital = word.isupper() and len(word) > 1
    flags = SYMBOL * (len(word.translate(None, SYMBOLS)) < len(word)) + CAPITAL * capital
    flags += FUNCTION * (low.strip(b".,;:!?") in FUNCTION_WORDS)
    flags += ORDINARY * (not capital and bool(ORDINARY_SHAPE.match(shape)) and word[-2:] != b"!!")
    buckets = [xxhash.xxh3_64_intdigest(text, seed) % BUCKETS for seed, text in enumerate((low, shape))]
    return np.array([*buckets, flags], "<u4").tobytes()


@keep_for_worker
def _words() -> Memo:
    return Memo(_describe)


@dataclass(frozen=True)
class Document:
    """Word and shape buckets of a text in word order, and the shares that the labellers look at."""

    buckets: np.ndarray
    shares: tuple[float, ...]

    @staticmethod
    def of(text: str | None) -> Document | None:
        words = split_words(text)
        if not words:
            return None
        table = np.frombuffer(b"".join(map(_words().__getitem__, words)), "<u4").reshape(-1, 3)
        flags, n = table[:, 2], len(words)
        echo = table[1:, 0] == table[:-1, 0]
        echoes, runs = float(echo.sum()) / n, float((echo[1:] & echo[:-1]).sum()) / n
        symbols, capitals, function, ordinary = (
            float(((flags & flag) > 0).sum()) / n for flag in (SYMBOL, CAPITAL, FUNCTION, ORDINARY)
        )
        return Document(table[:, :2], (symbols, capitals, echoes, runs, 1 - function, 1 - ordinary))

    def votes(self) -> int:
        """The labellers' votes as one number in base 3."""
        pattern = 0
        for value, (_, bad, good) in zip(self.shares, LABELLERS, strict=True):
            vote = BAD if value > bad else GOOD if good is not None and value < good else ABSTAIN
            pattern = 3 * pattern + vote
        return pattern

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct buckets with the square roots of their shares of the text."""
        found, counts = np.unique(self.buckets, return_counts=True)
        values = np.sqrt(counts / len(self.buckets))
        return np.append(found, ECHO).astype(np.int32), np.append(values, min(1.0, 10 * self.shares[2]))


def label_patterns(counts: dict[int, int], rounds: int = 100) -> np.ndarray:
    """The probability of a good document for each vote pattern, by expectation-maximisation.

    Labellers are taken as independent given the truth.  The first guess is that a document is good
    unless some labeller calls it bad.  One document of each kind is added to every count.
    """
    patterns = np.arange(3 ** len(LABELLERS))
    votes = np.stack([patterns // 3**k % 3 for k in reversed(range(len(LABELLERS)))], axis=1)
    weight = np.zeros(len(patterns))
    weight[list(counts)] = list(counts.values())
    belief = np.where((votes == BAD).any(1), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.log((weight @ belief + 1) / (weight @ (1 - belief) + 1)) * np.ones(len(patterns))
        for k in range(len(LABELLERS)):
            told = np.stack([np.bincount(votes[:, k], weight * b, 3) + 1 for b in (belief, 1 - belief)])
            told /= told.sum(1, keepdims=True)
            odds += np.log(told[0] / told[1])[votes[:, k]] * (votes[:, k] != ABSTAIN)
        belief = 1 / (1 + np.exp(-odds))
    return belief


def fit_linear(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic model on soft labels, the bias last; full-batch gradient steps with momentum."""
    weights, speed = np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2)
    if not rows:
        return weights
    index = np.concatenate([np.append(i, BUCKETS + 1) for i, _ in rows])
    value = np.concatenate([np.append(v, 1.0) for _, v in rows])
    row = np.repeat(np.arange(len(rows)), [len(i) + 1 for i, _ in rows])
    for _ in range(rounds):
        margin = np.bincount(row, value * weights[index], len(rows))
        error = 1 / (1 + np.exp(-margin)) - labels
        gradient = np.bincount(index, value * error[row], BUCKETS + 2) / len(rows)
        speed = 0.9 * speed - 2.0 * (gradient + 1e-5 * weights)
        weights += speed
    return weights


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_documents: int = TRAIN_DOCUMENTS) -> bytes:
    """The scorer's weights (float32 bytes).

    The accuracies of the labellers come from the votes on all documents.  The linear scorer is
    fitted on about ``train_documents`` of them and never more, drawn by hashes of the id, the text
    and the row's place in the table, so that missing and repeated ids or rows are drawn like others.
    """

    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([-1 if d is None else d.votes() for d in map(Document.of, texts)], dtype="int32")

    votes = docs.select(F.pandas_udf(vote, "int")(text_col).alias("votes")).groupBy("votes").count().collect()
    counts = {r["votes"]: r["count"] for r in votes if r["votes"] >= 0}
    belief = label_patterns(counts)
    share = min(1.0, train_documents / max(sum(counts.values()), 1))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, d) for key, d in zip(batch.iloc[:, 0], map(Document.of, batch.iloc[:, 1]), strict=True) if d is not None]
            rows = [(key, d.votes(), *(x.astype(k).tobytes() for x, k in zip(d.features(), ("<i4", "<f4"), strict=True))) for key, d in found]
            yield pd.DataFrame(rows, columns=["key", "votes", "buckets", "shares"])

    keyed = docs.select(F.xxhash64(id_col, text_col, F.monotonically_increasing_id()).alias("key"), text_col)
    sample = keyed.where(F.pmod("key", F.lit(1_000_000)) < round(share * 1_000_000))
    described = sample.mapInPandas(describe, "key long, votes int, buckets binary, shares binary")
    rows = described.orderBy("key").limit(train_documents).collect()
    features = [(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return fit_linear(features, belief[[r.votes for r in rows]]).astype("<f4").tobytes()


def score(text: Column, weights: bytes) -> Column:
    """The probability that a text is good; 0 for a text that is null or has no words."""

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.frombuffer(weights, "<f4").astype(float)
        for texts in batches:
            scores = []
            for document in map(Document.of, texts):
                if document is None:
                    scores.append(0.0)
                    continue
                buckets, values = document.features()
                scores.append(1 / (1 + np.exp(-(table[buckets] @ values + table[-1]))))
            yield pd.Series(scores, dtype=float)

    return F.pandas_udf(judge, "double")(text)
