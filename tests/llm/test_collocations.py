"""Phrase mining against a brute-force form on small, made-up texts."""

import random
import re
from collections import Counter

import pytest

from cadence.llm import collocations
from cadence.llm.collocations import PhraseTrie, Words, find_collocations


def brute_force(docs, min_count, percent, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    found = []
    for (lang, phrase), a in candidates.items():
        def inside(longer):
            return len(longer) > len(phrase) and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
        if any(lg == lang and inside(p) and 100 * b >= percent * a for (lg, p), b in candidates.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    rows, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return rows


def made_up(seed):
    rng = random.Random(seed)
    words = ["Of", "of", "the", "ÉTÉ", "été", "new york", "a", "b", "c", "\x1c", "(x)", "donaudampfschifffahrt", "donaudampfschifffahrten"]
    fixed = ["state of the art", "in  the\tend", "a b c a b c", "of the"]
    marks = [" ", " ", " ", " ", "\t", ". ", ",", "\n", "\x0b", "\r\n"]
    docs = [
        ("".join(rng.choice(words + fixed) + rng.choice(marks) for _ in range(rng.randint(0, 60))), rng.choice(["en", "fr", None]))
        for _ in range(60)
    ]
    return [*docs, (None, "en"), ("", None), (" \t\n", "fr"), docs[3], docs[3], ("alone " * 50, "de")]


@pytest.mark.parametrize("bound", [500_000, 60])
def test_matches_brute_force(spark, monkeypatch, bound):
    """Also where the phrases do not fit into one trie."""
    monkeypatch.setattr(collocations, "TRIE_PHRASES", bound)
    docs = made_up(3)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, phrase int").repartition(3)
    got = find_collocations(frame, min_count=12, top=15).collect()
    expected = brute_force(docs, 12, 80, 15)
    assert len(expected) > 20
    assert sorted(map(tuple, got)) == sorted(expected)


def test_trie_finds_its_phrases_only():
    rng = random.Random(1)
    phrases = {(rng.choice("xy"), " ".join(rng.choice("abcdefgh") for _ in range(2))) for _ in range(50)}
    trie = PhraseTrie(sorted(phrases))
    words = [rng.choice("abcdefghi") for _ in range(500)]
    for lang in "xyz":
        found = trie.accept(lang, Words(" ".join(words))) != trie.dead
        assert found.tolist() == [(lang, " ".join(words[i : i + 2])) in phrases for i in range(499)]


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
