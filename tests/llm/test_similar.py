"""The similarity join against all pairs, on small made-up documents."""

import random

import numpy as np
import pytest

from cadence.llm import similar
from cadence.llm.similar import FREQUENT, finer_signatures, frequent_shingles, parity_of, shingles, signatures, similar_groups


def brute_force(docs, width, percent):
    sets = {}
    for i, text in docs:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def near_copies(rng, groups, most):
    docs, common = [], [" ".join(rng.choices("pqrstuvw", k=60)) for _ in range(3)]
    for _ in range(groups):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([2, 8, 30, 60, 200]))] + rng.choice(["", *common]).split()
        for _ in range(rng.randint(1, most)):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = f"w{rng.randint(0, 400)}"
            docs.append(" ".join(words))
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, width, percent):
    rng = random.Random(width)
    docs = near_copies(rng, 25, 14)
    docs += [(900, None), (901, " \n"), (902, "a b"), (903, "A  b"), (904, "a c"), (905, "É b c d e f"), (906, "é b c d e f")]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]
    rows = similar_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, width, percent)


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(3000):
        size = int(np.exp(rng.uniform(0, 7)))
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        lost = rng.integers(0, len(a) * (100 - percent) // 100 + 1)
        gained = rng.integers(0, len(a) * (100 - percent) // 100 + 1)
        b = np.unique(np.r_[rng.permutation(a)[lost:], rng.integers(0, 2**64, gained, dtype=np.uint64)])
        common = len(np.intersect1d(a, b))
        if 100 * common < percent * (len(a) + len(b) - common):
            continue
        both = np.union1d(a, b)
        frequent = np.sort(rng.permutation(both)[: int(len(both) * rng.choice([0, 0.5, 0.9, 1]))])
        assert np.intersect1d(signatures(a, frequent, percent), signatures(b, frequent, percent)).size


@pytest.mark.parametrize("percent", [70, 80, 85, 100])
def test_similar_sets_of_a_family_share_a_finer_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        a = np.unique(rng.integers(0, 2**64, int(np.exp(rng.uniform(0, 6.5))), dtype=np.uint64))
        most = len(a) * (100 - percent) // 100 + 1
        b = np.unique(np.r_[rng.permutation(a)[rng.integers(0, most) :], rng.integers(0, 2**64, rng.integers(0, most), dtype=np.uint64)])
        common = len(np.intersect1d(a, b))
        if 100 * common < percent * (len(a) + len(b) - common):
            continue
        both = np.union1d(a, b)
        others = rng.integers(0, 2**64, rng.integers(0, len(a) + 1), dtype=np.uint64)
        usual = np.unique(np.r_[rng.permutation(both)[: int(len(both) * rng.choice([0, 0.5, 0.9, 1]))], others])
        often = rng.integers(4, 51, len(usual))
        (away, sigs), (other_away, other_sigs) = (finer_signatures(x, usual, often, 50, percent) for x in (a, b))
        assert away + other_away <= 0 or np.intersect1d(sigs, other_sigs).size


def test_a_large_group_of_near_copies_is_not_compared_all_with_all(spark, monkeypatch):
    """Made-up copies of one text with up to six changed words: many are similar to few others or none."""
    rng, docs = random.Random(8), []
    for i in range(300):
        words = [f"w{k}" for k in range(150)]
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(150)] = f"own{rng.randrange(10**6)}"
        docs.append((i, " ".join(words)))
    compared, verify = [], similar.verified

    def counted(pairs, *args):
        compared.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(similar, "verified", counted)
    rows = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(docs, 4, 85)
    assert sum(compared) < 20 * len(docs)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert len(shingles(None, 4)) == 0


def test_parity_bits_differ_in_no_more_places_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 50, 5000):
        base = rng.integers(0, 2**63, size + 20).astype(np.uint64)
        a, b = np.unique(base[:size]), np.unique(base[size // 10 :])
        bits = sum(int(x).bit_count() for x in (parity_of(a) ^ parity_of(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_repeated_ids_keep_their_own_texts(spark):
    """Made-up texts; two different texts share id 1, and one of them has a near copy."""
    long = " ".join(f"w{i}" for i in range(200))
    other = " ".join(f"v{i}" for i in range(200))
    rows = [(1, long), (1, other), (2, long + " end"), (None, other + " end"), (3, None), (3, None)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found) == [
        (0, 197, 1), (1, 196, 1), (1, 196, 1), (2, 197, 1), (3, 0, 3), (3, 0, 3)
    ]


def test_shingles_spread_thinly_over_tasks_count_as_frequent(spark):
    passage = "a passage that every fifth of these made-up texts has"
    docs = [(i, f"{passage if i % 5 == 0 else ''} own{i} words{i} only{i} here{i}") for i in range(5 * FREQUENT)]
    found = frequent_shingles(spark.createDataFrame(docs, "doc_id long, text string").repartition(FREQUENT), 4, "text")
    assert set(found.tolist()) == {int(code) >> 32 for code in shingles(passage, 4)}
