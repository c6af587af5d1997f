"""Phrases of two to four words that occur together more often than their parts suggest.

Phrases are counted by length.  Those of ``n`` words that occur often enough form a double-array
trie, which every task gets.  A task advances the states of all its text positions word by word;
where the state of a position and that of the next one both accept, the ``n + 1`` words from there
are a candidate, as a phrase is never more frequent than its parts.  Candidates are counted by task
and the counts summed.  Only candidates that occur are ever listed, since joining all phrases that
overlap would take the square of a common word's neighbours.

A trie holds a bounded number of phrases.  Where there are more, they are dealt over several tries,
each of which goes over the texts.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.metrics import idiv
from cadence.sources.storage import materialize

UNDETERMINED = "und"
#: Phrases that one trie holds, about.
TRIE_PHRASES = 500_000
#: Places tried for the children of a state before the trie grows for them.
TRIES = 50
#: Odd multiplier that spreads the bits of a word's hash.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

#: Blanks part words; marks and line breaks also end a piece.
_BLANK, _MARK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _MARK


class Words:
    """The words of a text with A-Z in lower case: where they lie, their pieces and their 64-bit hashes."""

    def __init__(self, text: str):
        self.data = text.encode("utf-8", "surrogatepass").lower() + b"\n" + bytes(8)
        kinds = _KINDS[np.frombuffer(self.data, np.uint8)[:-8]]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(kinds == _MARK, dtype=np.int32)[self.starts]
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Takes in eight bytes of all words at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        left = self.ends - self.starts
        hashes = left.astype(np.uint64) * SPREAD
        at, rest = self.starts, np.arange(len(self.starts))
        while len(rest):
            unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
            mixed = (hashes[rest] ^ (eights[at] << unused >> unused)) * SPREAD
            hashes[rest] = mixed ^ (mixed >> np.uint64(32))
            more = left > 8
            at, left, rest = at[more] + 8, left[more] - 8, rest[more]
        return hashes

    def __len__(self) -> int:
        return len(self.starts)

    def text(self, word: int) -> str:
        return self.data[self.starts[word] : self.ends[word]].decode("utf-8", "surrogatepass")


class PhraseTrie:
    """Double-array trie of phrases of equal length, by language.

    The child of state ``s`` by word number ``w`` is state ``base[s] + w`` if ``check`` names ``s``
    there.  Unknown words have number 0 and lead to the dead state, as does the dead state itself.
    """

    def __init__(self, phrases: list[tuple[str, str]]):
        split = [(lang, phrase.split(" ")) for lang, phrase in phrases]
        self.names = ["", *dict.fromkeys(w for _, words in split for w in words)]
        numbered = {word: number for number, word in enumerate(self.names)}
        hashes = Words(" ".join(self.names[1:])).hashes
        self.numbers = np.r_[0, np.argsort(hashes) + 1]
        self.hashes = np.r_[np.uint64(0), np.sort(hashes)]
        self.roots = {lang: n for n, lang in enumerate(dict.fromkeys(lang for lang, _ in split))}
        self.length = len(split[0][1]) if split else 0
        # Twice as many slots as states, so that a few tries find room for the children of a state.
        room = np.zeros(2 * self.length * len(split) + len(self.names) + len(self.roots), bool)
        room[len(self.roots) :] = True
        base, check, rng = {}, {}, random.Random(0)
        states = [self.roots[lang] for lang, _ in split]
        for level in range(self.length):
            children = defaultdict(set)
            numbers = [numbered[words[level]] for _, words in split]
            for state, number in zip(states, numbers, strict=True):
                children[state].add(number)
            for state, below in sorted(children.items(), key=lambda c: -len(c[1])):
                below = np.array(list(below))
                for _ in range(TRIES):
                    place = rng.randrange(len(room) - len(self.names) + 1)
                    if room[place + below].all():
                        break
                else:
                    place = len(room)
                    room = np.r_[room, np.ones(len(self.names), bool)]
                room[place + below] = False
                base[state] = place
                check.update(dict.fromkeys((place + below).tolist(), state))
            states = [base[state] + number for state, number in zip(states, numbers, strict=True)]
        self.dead = len(room) + len(self.names)
        self.base = np.zeros(self.dead + 1, np.int32)
        self.check = np.full(self.dead + 1, -1, np.int32)
        self.base[list(base)] = list(base.values())
        self.check[list(check)] = list(check.values())

    def accept(self, lang: str, words: Words) -> np.ndarray:
        """For every word from which ``length`` words are left: its state after them."""
        found = np.searchsorted(self.hashes[1:], words.hashes, "right")
        numbers = np.where(self.hashes[found] == words.hashes, self.numbers[found], 0)
        n = max(len(numbers) - self.length + 1, 0)
        states = np.full(n, self.roots.get(lang, self.dead))
        for level in range(self.length):
            below = self.base[states] + numbers[level : level + n]
            states = np.where(self.check[below] == states, below, self.dead)
        return states

    def phrases(self, states: np.ndarray) -> tuple[list[str], list[str]]:
        """The language and the phrase of every accepting state."""
        langs, words = list(self.roots), []
        for _ in range(self.length):
            above = self.check[states]
            words.append([self.names[n] for n in (states - self.base[above]).tolist()])
            states = above
        joined = [" ".join(reversed(parts)) for parts in zip(*words, strict=True)]
        return [langs[s] for s in states.tolist()], joined


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The words of every batch, by language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            yield lang, Words("\n".join(texts))


def _count_words(docs: DataFrame) -> DataFrame:
    """Rows (lang, phrase, hashed, n) for all single words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words in _batches(batches):
            hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pd.DataFrame({"lang": lang, "phrase": list(map(words.text, first)), "hashed": hashes.view(np.int64), "n": counts})

    counted = docs.mapInPandas(count, "lang string, phrase string, hashed long, n long")
    return counted.groupBy("lang", "phrase", "hashed").agg(F.sum("n").alias("n"))


def _count_longer(docs: DataFrame, words: DataFrame, trie: PhraseTrie, whole: bool, min_count: int) -> DataFrame:
    """Rows (lang, phrase, n): phrases one word longer than those of the trie that occur ``min_count`` times.

    Tasks send states and hashes of the next word; only what is frequent becomes text again, with
    the help of the frequent ``words``.  ``whole`` says that the trie has all shorter phrases.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for lang, words in _batches(batches):
            accepted = trie.accept(lang, words)
            states = accepted[:-1]
            good = (states != trie.dead) & (words.pieces[: len(states)] == words.pieces[trie.length :])
            if whole:
                good &= accepted[1:] != trie.dead
            following, codes = np.unique(words.hashes[trie.length :][good], return_inverse=True)
            pairs, counts = np.unique(states[good] * len(following) + codes, return_counts=True)
            state, code = np.divmod(pairs, max(len(following), 1))
            yield pd.DataFrame({"state": state, "hashed": following[code].view(np.int64), "n": counts})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, phrase = shared.value.phrases(batch["state"].to_numpy())
            yield pd.DataFrame({"lang": lang, "shorter": phrase, "hashed": batch["hashed"], "n": batch["n"]})

    counted = docs.mapInPandas(count, "state long, hashed long, n long").groupBy("state", "hashed").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= min_count).mapInPandas(read, "lang string, shorter string, hashed long, n long")
    last = words.select("lang", F.col("phrase").alias("last"), "hashed")
    return frequent.join(last, ["lang", "hashed"]).select("lang", F.concat_ws(" ", "shorter", "last").alias("phrase"), "n")


def count_phrases(docs: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``min_count`` times, and the words per language.

    ``docs`` has the columns ``lang`` and ``text``, neither null.  The phrases are rows
    (lang, phrase, length, n), the totals rows (lang, total).
    """
    words = materialize(_count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [materialize(words.where(F.col("n") >= min_count))]
    while len(levels) < longest:
        shorter, size = levels[-1], levels[-1].count()
        tries = max(1, math.ceil(size / TRIE_PHRASES))
        counted = None
        for number in range(tries if size else 0):
            dealt = shorter.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)) == number)
            trie = PhraseTrie([(r.lang, r.phrase) for r in dealt.select("lang", "phrase").collect()])
            part = materialize(_count_longer(docs, levels[0], trie, tries == 1, min_count))
            counted = part if counted is None else counted.unionByName(part)
        if counted is None:
            break
        levels.append(counted)
    phrases = levels[0].drop("hashed").withColumn("length", F.lit(1))
    for length, level in enumerate(levels[1:], 2):
        phrases = phrases.unionByName(level.withColumn("length", F.lit(length)))
    return phrases, totals


def _joined(words, start, size):
    return F.array_join(F.slice(words, start, size), " ")


def _score(a, parts):
    """floor(2,000,000 a / parts) without overflow."""
    return idiv(F.lit(2_000_000).cast("decimal(10,0)") * a.cast("decimal(20,0)"), parts.cast("decimal(20,0)"))


def find_collocations(
    docs: DataFrame, min_count: int = 30, longest: int = 4, absorbed_percent: int = 80, top: int = 2000,
    lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of 2 to ``longest`` words lies within a piece between punctuation marks or line breaks
    and occurs ``a`` times, at least ``min_count``.  It is cut where its two parts, which occur ``l``
    and ``r`` times, hold together least: ``score`` is 2,000,000 a / (l + r), rounded down.  A phrase
    inside a longer one that has ``absorbed_percent`` of its occurrences is left out.  ``n`` is the
    number of words of the language.  Ties go to the more frequent phrase, then to the one that
    sorts first.

    Null texts count as empty and a null language as ``und``.  Repeated rows count each time.  Tables
    without a frequent phrase give no rows.  Other input columns are not used.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col(text_col).alias("text")
    ).where(F.col("text").isNotNull())
    counted, totals = count_phrases(texts, min_count, longest)
    phrases = counted.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "words", "length", F.col("n").alias("a"), F.explode(F.expr("sequence(1, length - 1)")).alias("cut"))
    cuts = cuts.withColumns({
        "first": _joined(F.col("words"), F.lit(1), F.col("cut")),
        "rest": _joined(F.col("words"), F.col("cut") + 1, F.col("length") - F.col("cut")),
    })
    first = counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    weakest = F.min(F.struct("score", "cut", "l", "r"))
    scored = (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
        .withColumn("score", _score(F.col("a"), F.col("l") + F.col("r")))
        .groupBy("lang", "phrase", "a").agg(weakest.alias("at"))
    )
    inner = F.explode(F.expr(
        "flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1), at -> array_join(slice(words, at, size), ' '))))"
    ))
    around = phrases.where("length > 2").select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    held = F.lit(100).cast("decimal(10,0)") * F.col("longer").cast("decimal(20,0)") >= F.lit(absorbed_percent).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)")
    kept = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(held, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "at.l", "at.r", F.col("total").alias("n"), "at.score"
    )
