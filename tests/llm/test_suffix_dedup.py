"""Removal of repeated bytes against a brute-force form on small, made-up documents."""

import random
from collections import Counter

import numpy as np
import pytest

from cadence.llm import suffix_sort
from cadence.llm.suffix_dedup import remove_repeated_bytes


def brute_force(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = True
        yield len(d), int(gone.sum()), int(np.count_nonzero(gone[:-1] & ~np.r_[False, gone[:-1]][: len(d)])), bytes(b for b, g in zip(d, gone) if not g)


def made_up(width):
    rng = random.Random(width)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(5, 3 * width))) for _ in range(8)] + ["=" * 3 * width]
    texts = ["".join(rng.choices([*passages, "own", f"{i} "], k=rng.randint(0, 8))) for i in range(80)]
    texts += [None, "", "x" * (width - 1), "y" * width, "z" * (width + 1), texts[5], texts[5], "ab" * width]
    return texts


@pytest.mark.parametrize("width", [200, 20])
def test_matches_brute_force(spark, width):
    texts = made_up(width)
    frame = spark.createDataFrame([(t, k, k) for k, t in enumerate(texts)], "text string, cut int, start int")
    got = {r.start: tuple(r["cut"]) for r in remove_repeated_bytes(frame.repartition(3), width).collect()}
    assert got == dict(enumerate(brute_force(texts, width)))


def test_sorts_more_suffixes_than_memory_holds(monkeypatch):
    monkeypatch.setattr(suffix_sort, "HELD", 500)
    text, width = np.frombuffer("".join(t or "" for t in made_up(37)).encode(), np.uint8), 37
    windows = [text[i : i + width].tobytes() for i in range(len(text) - width + 1)]
    got = np.concatenate(list(suffix_sort.repeated_windows(text, iter([np.arange(len(windows))]), width)))
    seen = Counter(windows)
    assert np.sort(got).tolist() == [i for i, w in enumerate(windows) if seen[w] > 1]


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "text string")).count() == 0
