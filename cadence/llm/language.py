"""Language identification by unigram models that sum over all segmentations of a word.

The pieces are the letter sequences of a public subword vocabulary, with a leading space at the
start of a word.  Each language has its own piece probabilities.  A word's probability under a
language is the sum over every way to cut it into pieces, computed by the forward algorithm, and
a text's is the product over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.encoding import keep_for_worker, load_ranks
from cadence.llm.vocabulary import Vocabulary

MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Probability of a character that the labelled documents do not have.
UNSEEN = 1e-7
#: Words scored side by side, which bounds a worker's memory.
WORDS = 10_000
#: Characters of a word after which its probabilities are scaled up, so that they do not vanish.
STRIDE = 16
#: What a text's log-likelihood per letter may lack to the lowest twentieth of its language: half the probability.
MARGIN = 0.7
#: What the log-likelihood of a whole text may lack besides, so that a key or a few names do not condemn a short one.
SLACK = 100.0
WORD = re.compile(r"[^\W\d_]+")


def pieces_of(vocabulary: bytes) -> frozenset[str]:
    """Lower-case letter sequences among the tokens, some with a leading space."""
    found = set()
    for token in load_ranks(vocabulary):
        piece = token.decode("utf-8", "ignore").lower()
        if piece.strip(" ").isalpha() and piece.rfind(" ") <= 0:
            found.add(piece)
    return frozenset(found)


def letters(text: str | None) -> list[str]:
    """The words of a text in lower case: runs of letters."""
    found = WORD.findall(text.lower()) if text else []
    if not all(map(str.isalpha, found)):  # numerals such as fractions count as word characters
        found = ["".join(filter(str.isalpha, w)) for w in found]
        found = [w for w in found if w]
    return found


def expected_pieces(word: str, pieces: frozenset[str], longest: int) -> dict[str, float]:
    """Expected uses of each piece in a random segmentation, all pieces being equally likely.

    Single characters always count as pieces, so every word has a segmentation.  ``longest`` is the
    length of the longest piece.  Each beginning's probability is kept relative to the one before, as
    that of a long word would vanish.
    """
    text, weight = " " + word, 1 / (len(pieces) + 1)
    ratios, ways = [1.0], []
    for end in range(1, len(text) + 1):
        into, value = [], weight
        for start in range(end - 1, max(0, end - longest) - 1, -1):
            piece = text[start:end]
            if start == end - 1 or piece in pieces:
                into.append((start, piece, value))
            value /= ratios[start]
        ratios.append(sum(value for _, _, value in into))
        ways.append(into)
    reached = [0.0] * len(text) + [1.0]
    uses: dict[str, float] = defaultdict(float)
    for end in range(len(text), 0, -1):
        for start, piece, value in ways[end - 1]:
            used = reached[end] * value / ratios[end]
            uses[piece] += used
            reached[start] += used
    return uses


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities: one row of ``table`` (float64 bytes) per piece, one column per language."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    table: bytes


def _larger(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in batches of at least ``WORDS``, but for the last."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= WORDS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def fit(
    labelled: DataFrame, vocabulary: Vocabulary, lang_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Learn piece probabilities from all rows that have a text and a language.

    Words are counted first, so each is cut into pieces once per language.  The result's size is
    bounded by the vocabulary and the number of languages.  Without such rows the model knows no
    language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())

    def listed(words: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for lang, counted in words.items():
            yield pd.DataFrame({"lang": lang, "word": list(counted), "n": list(counted.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                words[lang].update(letters(text))
            if sum(map(len, words.values())) > COUNTED_WORDS:
                yield from listed(words)
                words.clear()
        yield from listed(words)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = _cutter(vocabulary)
        longest = max(map(len, cutter.pieces), default=1)
        uses: dict[tuple[str, str], float] = defaultdict(float)
        for batch in _larger(batches):
            long = batch.word.str.len() > cutter.LONGEST
            for lang, word, n in batch[long].itertuples(index=False):
                for piece, share_of_word in expected_pieces(word, cutter.pieces, longest).items():
                    uses[lang, piece] += n * share_of_word
            for lang, some in batch[~long].groupby("lang"):
                for piece, used in cutter(some.word.tolist(), some.n.to_numpy()).items():
                    uses[lang, piece] += used
        yield pd.DataFrame([(*key, value) for key, value in uses.items()], columns=["lang", "piece", "uses"])

    counted = (
        rows.select(lang_col, text_col)
        .mapInPandas(count, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .mapInPandas(cut, "lang string, piece string, uses double")
        .groupBy("lang", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toPandas()
    )
    table = counted.pivot(index="piece", columns="lang", values="uses").fillna(0.0).sort_index().sort_index(axis=1)
    smoothed = (table + 0.01) / (table + 0.01).sum()
    return LanguageModel(tuple(map(str, table.columns)), tuple(table.index), smoothed.to_numpy("<f8").tobytes())


class WordScorer:
    """Log-probabilities of words under every language, summed over all segmentations.

    A trie of the pieces is followed from every character of all words at once, which gives the
    pieces that start there.  The forward algorithm then goes through the words side by side.
    """

    def __init__(self, model: LanguageModel):
        self.table = np.frombuffer(model.table, "<f8").reshape(-1, len(model.languages))
        self.table = np.vstack([self.table, np.full(len(model.languages), UNSEEN)])
        self.longest = max(map(len, model.pieces), default=1)
        self.alphabet = np.unique(np.array([ord(c) for c in set("".join(model.pieces))], np.uint32))
        code = {chr(c): n for n, c in enumerate(self.alphabet.tolist(), 1)}
        edges: dict[int, int] = {}
        rows = [-1]
        for row, piece in enumerate(model.pieces):
            state = 0
            for c in piece:
                state = edges.setdefault(state * (len(code) + 1) + code[c], len(rows))
                if state == len(rows):
                    rows.append(-1)
            rows[state] = row
        self.rows = np.array(rows)
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[e] for e in self.edges.tolist()], np.int64)

    def _arcs(self, characters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and table row of the pieces at each character, of whose word ``left`` are left."""
        place = np.searchsorted(self.alphabet, characters).clip(max=len(self.alphabet) - 1)
        codes = np.where(self.alphabet[place] == characters, place + 1, 0)
        at, state, found = np.arange(len(characters)), np.zeros(len(characters), np.int64), []
        for length in range(1, self.longest + 1):
            keys = state * (len(self.alphabet) + 1) + codes[at + length - 1]
            edge = np.searchsorted(self.edges, keys).clip(max=len(self.edges) - 1)
            known = self.edges[edge] == keys
            rows = np.where(known, self.rows[self.targets[edge]], -1)
            if length == 1:
                found.append((at, np.ones_like(at), rows))  # row -1 is that of unseen characters
            else:
                found.append((at[rows >= 0], np.full((rows >= 0).sum(), length), rows[rows >= 0]))
            known &= left[at] > length
            at, state = at[known], self.targets[edge[known]]
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def __call__(self, words: list[str]) -> np.ndarray:
        """One row per word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        characters = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le", "surrogatepass"), "<u4")
        word = np.repeat(np.arange(len(words)), sizes)
        offset = np.arange(len(characters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, length, row = self._arcs(characters, sizes[word] - offset)
        # A word has a place before each character and one at its end.
        begins = np.cumsum(sizes + 1) - sizes - 1
        ahead = np.zeros((len(characters) + len(words), self.table.shape[1]))
        ahead[begins] = 1.0
        scale = np.zeros((len(words), self.table.shape[1]))
        source = start + word[start]
        ends = offset[start] + length
        order = np.lexsort((source + length, ends))
        source, target, row = source[order], (source + length)[order], row[order]
        bounds = np.searchsorted(ends[order], np.arange(1, sizes.max(initial=0) + 2))
        for end, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), 1):
            firsts = np.flatnonzero(np.diff(target[a:b], prepend=-1))
            ahead[target[a:b][firsts]] = np.add.reduceat(ahead[source[a:b]] * self.table[row[a:b]], firsts)
            if end % STRIDE == 0:
                longer = np.flatnonzero(sizes > end)
                reached = ahead[begins[longer] + end]
                scale[longer] += np.log(reached)
                for back in range(min(end, self.longest) + 1):
                    ahead[begins[longer] + end - back] /= reached
        return np.log(ahead[begins + sizes]) + scale


class WordCutter:
    """Expected uses of each piece, as ``expected_pieces`` has them, for many words side by side."""

    #: Characters of the longest words cut side by side; the probabilities of longer ones would vanish.
    LONGEST = 40

    def __init__(self, pieces: frozenset[str]):
        self.pieces, self.names = pieces, np.array(sorted(pieces), object)
        self.scorer = WordScorer(LanguageModel(("",), tuple(self.names), np.ones(len(pieces)).tobytes()))

    def __call__(self, words: list[str], counts: np.ndarray) -> dict[str, float]:
        """The uses in all words, of which there are ``counts``."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        characters = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le", "surrogatepass"), "<u4")
        word = np.repeat(np.arange(len(words)), sizes)
        offset = np.arange(len(characters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, length, row = self.scorer._arcs(characters, sizes[word] - offset)
        source, of, begins = start + word[start], word[start], np.cumsum(sizes + 1) - sizes - 1
        target, weight = source + length, 1 / (len(self.pieces) + 1)
        ahead, behind = np.zeros((2, len(characters) + len(words)))
        ahead[begins], behind[begins + sizes] = 1.0, 1.0
        for into, out, sums, place in ((target, source, ahead, offset[start] + length), (source, target, behind, -offset[start])):
            order = np.lexsort((into, place))
            bounds = np.flatnonzero(np.diff(place[order], prepend=place.min() - 1, append=place.max() + 1))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                some = order[a:b]
                firsts = np.flatnonzero(np.diff(into[some], prepend=-1))
                sums[into[some][firsts]] = np.add.reduceat(sums[out[some]] * weight, firsts)
        used = counts[of] * ahead[source] * weight * behind[target] / ahead[begins + sizes][of]
        known = row >= 0
        total = np.bincount(row[known], used[known], len(self.names))
        rare, which = np.unique(characters[start[~known]], return_inverse=True)
        found = np.flatnonzero(total)
        uses = dict(zip(self.names[found], total[found].tolist(), strict=True))
        return uses | dict(zip(map(chr, rare.tolist()), np.bincount(which, used[~known], len(rare)).tolist(), strict=True))


@keep_for_worker
def _cutter(vocabulary: Vocabulary) -> WordCutter:
    return WordCutter(pieces_of(vocabulary.read()))


@keep_for_worker
def _scorer(model: LanguageModel) -> WordScorer:
    return WordScorer(model)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score``, ``log_likelihood`` and ``n_letters``.

    The score is the language's posterior probability given equal priors.  It tells the languages
    apart, but not a text in none of them; for that, see ``fits``.  The log-likelihood is that of
    the text's ``n_letters`` letters and word starts under the language.  A text that is null or has no letters is ``und`` with score 0, and so is every text under a
    model without languages.  Equal scores go to the language that sorts first.
    """
    n = len(model.languages)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [letters(value) if n else [] for value in texts]
            counts = np.array([len(words) for words in found])
            numbers: dict[str, int] = {}
            codes = np.fromiter((numbers.setdefault(word, len(numbers)) for words in found for word in words), np.int64, counts.sum())
            known = np.flatnonzero(counts)
            result = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "log_likelihood": 0.0, "n_letters": 0}, index=range(len(texts)))
            if len(known):
                words, scorer = list(numbers), _scorer(model)
                each = np.concatenate([scorer(words[at : at + WORDS]) for at in range(0, len(words), WORDS)])
                text = np.repeat(np.arange(len(texts)), counts)
                total = np.stack([np.bincount(text, column[codes], len(texts)) for column in each.T], axis=1)[known]
                best = total.argmax(1)
                most = total[np.arange(len(known)), best]
                result.loc[known, "lang"] = np.array(model.languages, object)[best]
                result.loc[known, "score"] = 1 / np.exp(total - most[:, None]).sum(1)
                result.loc[known, "log_likelihood"] = most
                result.loc[known, "n_letters"] = [sum(map(len, found[k])) + len(found[k]) for k in known]
            yield result

    return F.pandas_udf(predict, "lang string, score double, log_likelihood double, n_letters long")(text)


def usual_fits(labelled: DataFrame, model: LanguageModel, lang_col: str = "lang", text_col: str = "text") -> dict[str, float]:
    """Per language the log-likelihood per letter that all but a twentieth of its documents exceed.

    ``labelled`` should not be what the model was fitted on, whose texts fit it better than others.
    All its documents count, each with its value rounded to thousandths, so that their number per
    value is all that one task has to hold.
    """
    rows = labelled.where(F.col(lang_col).isin(*model.languages) & F.col(text_col).isNotNull())
    found = rows.select(F.col(lang_col).alias("label"), identify(F.col(text_col), model).alias("found"))
    fit_of = F.round(F.col("found.log_likelihood") / F.col("found.n_letters"), 3)
    # Texts taken for another language have no fit.  A filter on what was found would identify every text twice.
    counted = found.groupBy("label", F.when(F.col("found.lang") == F.col("label"), fit_of).alias("fit")).agg(F.count("*").alias("n"))
    usual = counted.groupBy("label").agg(F.percentile("fit", 0.05, F.col("n")).alias("fit")).collect()
    return {row["label"]: row["fit"] for row in usual if row["fit"] is not None}


def fits(found: Column, usual: dict[str, float]) -> Column:
    """Whether a text identified as ``found`` is about as probable as the documents of its language.

    Languages without a usual fit have nothing to compare with, so their texts fit.
    """
    if not usual:
        return F.lit(True)
    least = F.create_map(*(F.lit(x) for lang, fit in usual.items() for x in (lang, fit - MARGIN)))[found["lang"]]
    return F.coalesce(found["log_likelihood"] >= least * found["n_letters"] - SLACK, F.lit(True))
