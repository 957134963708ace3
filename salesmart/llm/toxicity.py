"""Toxicity of texts whose insults may be disguised.

1. A character language model (trigrams over letters and word breaks) is counted
   over every text.
2. Disguised words are restored: a digit or sign stands for a letter (``1d10t``),
   letters are doubled or drawn out (``stuuupid``) or spaced (``i d 1 o t``). Each run
   of one character opens a column of a lattice with what it may stand for: a letter,
   the letter twice, or, for what may separate words, a break or nothing. The Viterbi
   path that the language model likes best is the restored text. Words count as
   written, too, so a wrong guess hides nothing.
3. Markers of toxic text are learned from labelled documents: words, word beginnings,
   and beginnings that several words of a text share. A marker is what toxic
   documents have more often than chance explains, or what explains documents that
   no other marker does. A restored text is scored by its markers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_of

#: Documents per class that markers are learned from.
FIT_ROWS = 3000
PREFIXES = (4, 5, 6, 7)
#: Least chance of being toxic with a marker: of one that chance does not explain, and of one that explains further documents. One pair is chosen per fit.
PURITIES = ((0.85, 0.6), (0.9, 0.7), (0.95, 0.7), (0.95, 0.85))
#: Score from which a text counts as toxic, and how many toxic texts missed weigh as much as one clean text reported.
TOXIC_FROM, REPORTED_COST = 0.7, 5
#: Toxic documents that a marker must be in.
LEAST = 3
#: Signs and the letters that they are written for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
_PUNCTUATION = "!|+(*"  #: signs that may also just stand between words
_ONE = r"(?:[^\W_]|[@$!|+€(])"
_SPACED = re.compile(rf"(?<![^\W_])(?<![@$!|+€(]){_ONE}(?:[ .\-_*]+{_ONE}){{2,}}(?!{_ONE})")
_TOKEN = re.compile(r"[^\s,.;:?\"'<>=/]+")
_LETTER = re.compile(r"[^\W\d_]")
_TWICE = re.compile(r"([^\W\d_])\1")
_RUN = re.compile(r"(.)\1*", re.S)
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = 27  #: a-z and, as 0, everything else
_FOLD = np.zeros(1 << 16, np.uint8)
for _i, _c in enumerate("abcdefghijklmnopqrstuvwxyz"):
    _FOLD[ord(_c)] = _FOLD[ord(_c.upper())] = _i + 1
for _plain, _marked in {"a": "àáâãäå", "c": "ç", "e": "èéêë", "i": "ìíîï", "n": "ñ", "o": "òóôõö", "u": "ùúûü", "y": "ý"}.items():
    for _c in _marked:
        _FOLD[ord(_c)] = _FOLD[ord(_c.upper())] = _FOLD[ord(_plain)]
_CODE = _FOLD.tolist()


def _codes(text: str) -> np.ndarray:
    return _FOLD[np.frombuffer(text.encode("utf-16-le", "replace"), "<u2")]


def count_trigrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Trigram counts over all texts, as an array of 27 x 27 x 27. Each task sends one row per trigram that it saw."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            for one in batch["body"]:
                c = np.concatenate([[0], _codes(one), [0]]).astype(np.int32)
                total += np.bincount((c[:-2] * _LETTERS + c[1:-1]) * _LETTERS + c[2:] if len(c) > 2 else [], minlength=_LETTERS**3).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen.astype(np.int32), "n": total[seen]})

    counted = docs.select(text_of(text).alias("body")).mapInPandas(count, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = np.zeros(_LETTERS**3)
    for gram, n in counted.collect():  # at most 27^3 rows
        grams[gram] = n
    return grams.reshape((_LETTERS,) * 3)


def _choices(char: str, repeated: bool) -> list[tuple[str, list[int]]]:
    """What a run of ``char`` may stand for, each with its letter codes."""
    letters = LOOKALIKES.get(char, char if char.isalpha() else "")
    found = [letter * n for letter in letters for n in ((1, 2) if repeated else (1,))]
    if not letters or char in _PUNCTUATION:
        found += ["", " "] if not letters or char == "*" else [" "]
    return [(one, [_CODE[ord(c) & 0xFFFF] for c in one]) for one in found]


class Restorer:
    """Restores disguised words under a character language model."""

    def __init__(self, trigrams: np.ndarray):
        smooth = trigrams + 0.1
        costs = -np.log(smooth / smooth.sum(axis=2, keepdims=True))
        # a letter costs what it exceeds the average letter by, so that longer readings are not at a disadvantage
        costs[:, :, 1:] -= (smooth * costs).sum() / smooth.sum()
        self.costs = costs.ravel().tolist()
        self.choices = lru_cache(1 << 12)(_choices)
        self.words = lru_cache(1 << 17)(self._words)

    def restore(self, written: str) -> str:
        """The cheapest path through the lattice of ``written``; a state is the last two letters."""
        costs = self.costs
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for run in _RUN.finditer(written):
            best: dict[int, tuple[float, tuple | None]] = {}
            for one, codes in self.choices(run[1], run.end() - run.start() > 1):
                for state, (total, before) in paths.items():
                    for code in codes:
                        at = state * _LETTERS + code
                        total += costs[at]
                        state = at % _LETTERS**2
                    if state not in best or total < best[state][0]:
                        best[state] = (total, (before, one))
            paths = best
        path = min((total + costs[state * _LETTERS], i, link) for i, (state, (total, link)) in enumerate(paths.items()))[2]
        found = []
        while path:
            path, one = path
            found.append(one)
        return "".join(reversed(found))

    def _words(self, token: str) -> tuple[frozenset[str], frozenset[str]]:
        """The words of a token in lower case, as restored and as written."""
        written = frozenset(_WORD.findall(token))
        if not written or (token.isalpha() and not _TWICE.search(token)):
            return written, written
        token = token.rstrip("!*|")
        readings = {token, token.lstrip("(")}  # a leading bracket may be a letter or just a bracket
        return frozenset(w for one in readings for w in _WORD.findall(self.restore(one))), written

    def tokens(self, text: str) -> set[str]:
        """The distinct tokens of a text in lower case; spaced letters are a token, too."""
        text = text.lower()
        return {*_TOKEN.findall(text), *(run for run in _SPACED.findall(text) if _LETTER.search(run))}

    def beginnings(self, tokens: Iterable[str]) -> set[str]:
        """The distinct words of some tokens, marked by a final ``$``, and their first letters, once more with a ``+`` if several restored words share them."""
        both = [self.words(t) for t in tokens]
        restored: set[str] = set().union(*(r for r, _ in both))
        written = set().union(*(w for _, w in both)) - restored
        begins = Counter(w[:n] for n in PREFIXES for w in restored if len(w) >= n)
        shared = {b + "+" for b, n in begins.items() if n > 1}
        return {w + "$" for w in restored | written if len(w) > 2} | begins.keys() | {w[:n] for n in PREFIXES for w in written if len(w) >= n} | shared


def _beyond_chance(toxic: int, clean: int, share: float, tests: int) -> bool:
    """Whether so many toxic rows among those with a feature are no accident (Chernoff bound, corrected for the number of features)."""
    n = toxic + clean
    rate = toxic / n
    gap = rate * np.log(rate / share) + ((1 - rate) * np.log((1 - rate) / (1 - share)) if clean else 0.0)
    return rate > share and n * gap >= np.log(tests / 0.05)


def learn_markers(toxic: Iterable[set[str]], clean: Iterable[set[str]], base_rate: float, sure: float, likely: float) -> dict[str, float]:
    """Markers and the chance that a document with one is toxic, from the word beginnings of toxic and clean documents.

    ``sure`` and ``likely`` are the least chances described at ``PURITIES``.
    """
    index: dict[str, list[int]] = {}
    n_toxic = n_clean = 0
    for found in toxic:
        for one in found:
            index.setdefault(one, []).append(n_toxic)
        n_toxic += 1
    index = {k: v for k, v in index.items() if len(v) >= LEAST}
    among_clean = dict.fromkeys(index, 0)
    for found in clean:
        n_clean += 1
        for one in found & among_clean.keys():
            among_clean[one] += 1
    weight = (1 - base_rate) / max(1, n_clean) / (base_rate / max(1, n_toxic))  # of a clean row, so that the classes keep their true shares
    chance = {k: (len(v) + base_rate) / (len(v) + weight * among_clean[k] + 1) for k, v in index.items()}
    good = {k: np.array(v) for k, v in index.items() if chance[k] >= likely}
    share = n_toxic / max(1, n_toxic + n_clean)
    markers = {k: chance[k] for k, v in good.items() if chance[k] >= sure and share < 1 and _beyond_chance(len(v), among_clean[k], share, len(index))}
    open_rows = np.ones(n_toxic, bool)
    for k in markers:
        open_rows[good.pop(k)] = False
    while good:
        gain = {k: int(open_rows[v].sum()) for k, v in good.items()}
        good = {k: v for k, v in good.items() if gain[k] >= LEAST}
        if not good:
            break
        best = max(good, key=lambda k: (gain[k] * chance[k], -len(k), k))
        markers[best] = chance[best]
        open_rows[good.pop(best)] = False
    return markers


def combined(markers: dict[str, float], found: Iterable[str], rest: float) -> float:
    """The chance that a text with the markers ``found`` is toxic; ``rest`` is that of a text without any."""
    return 1 - (1 - rest) * float(np.prod([1 - markers[m] for m in sorted(found)]))


def choose_purities(toxic: list[str], clean: list[str], base_rate: float) -> tuple[float, float]:
    """The pair of ``PURITIES`` that judges best what it has not learned from: each half of the rows, after learning from the other."""

    def words(rows: list[str]) -> Iterator[set[str]]:
        return (set(r.split()) for r in rows)

    def cost(pair: tuple[float, float]) -> float:
        total = 0.0
        for k in (0, 1):
            markers = learn_markers(words(toxic[k::2]), words(clean[k::2]), base_rate, *pair)
            missed, reported = (np.mean([(combined(markers, one & markers.keys(), base_rate / 4) >= TOXIC_FROM) == wrong for one in words(rows[1 - k :: 2])] or [0]) for rows, wrong in ((toxic, False), (clean, True)))
            total += missed + REPORTED_COST * reported
        return total

    return min(PURITIES, key=cost)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", name: str = "score", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with a column ``name``, the chance that the text is toxic.

    ``learn`` says of a label's row whether it may be learned from. Up to
    ``fit_rows`` documents of each class, in the order of a hash of their ids, are
    used; all that is fitted, how pure a marker must be included, is fitted on them.
    Null and empty texts get the score of a text without markers. Without toxic
    labels every text does. Rows stay as they are, repeated ones too; a column
    already called ``name`` is replaced.
    """
    trigrams = count_trigrams(docs, text)
    usable = labels.where(learn & F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(F.col(doc_id).alias("labelled"), (F.col(label) == 1).alias("toxic")).distinct()
    sizes = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    base_rate = sizes.get(True, 0) / max(1, sum(sizes.values()))
    picked = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(fit_rows) for kind in (True, False)]
    sample = F.broadcast(picked[0].unionAll(picked[1]))  # 2 * fit_rows ids at most

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(trigrams)
        for batch in batches:
            batch["found"] = [" ".join(sorted(restorer.beginnings(restorer.tokens(t)))) for t in batch.pop("body")]
            yield batch

    read = docs.select(F.col(doc_id).alias("labelled"), text_of(text).alias("body")).join(sample, "labelled").select("toxic", "body").dropDuplicates()
    found = read.mapInPandas(beginnings, "toxic boolean, found string").checkpoint()
    # in a fixed order, so that the halves are the same in each run
    toxic, clean = ([r["found"] for r in found.where(F.col("toxic") == kind).orderBy(F.xxhash64("found"), "found").collect()] for kind in (True, False))
    markers = {}
    if toxic:
        markers = learn_markers((set(r.split()) for r in toxic), (set(r.split()) for r in clean), base_rate, *choose_purities(toxic, clean, base_rate))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(trigrams)

        @lru_cache(1 << 17)
        def telling(token: str) -> bool:
            """Whether a token can be part of a marker."""
            return any(w + "$" in markers or any(w[:n] in markers or w[:n] + "+" in markers for n in PREFIXES) for words in restorer.words(token) for w in words)

        for texts in batches:
            found = (restorer.beginnings(filter(telling, restorer.tokens(t))) & markers.keys() for t in texts)
            yield pd.Series([combined(markers, ms, base_rate / 4) for ms in found], dtype=float)

    return docs.withColumn(name, score(text_of(text)))
