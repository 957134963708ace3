"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics. Its covariance is
shrunk towards the pooled one and towards a diagonal, which keeps it invertible and
steady for small classes. The score compares the two log densities; each is a
Mahalanobis distance through a Cholesky factor that is computed once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_of

_SYMBOL = re.compile(r"[#*$%&|<>~^=+_{}\[\]\\@]")
_MARK = re.compile(r"[!?;:]")
_DIGIT = re.compile(r"[0-9]")
STATISTICS = [
    "log_words", "word_length", "word_length_spread", "symbols", "marks", "digits", "capitals",
    "top_word", "next_same", "new_words", "repeated_lines", "line_length", "stops",
]


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``; all of it is read."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    lengths = np.fromiter(map(len, words), np.int64, n)
    chars = int(lengths.sum())
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    counts = Counter(words)
    rate = lambda k, of: np.log1p(100 * k / of)  # rates are skewed, their logarithms less so
    return [
        np.log1p(n), float(lengths.mean()), float(np.log1p(lengths.std())),
        rate(len(_SYMBOL.findall(text)), chars), rate(len(_MARK.findall(text)), chars), rate(len(_DIGIT.findall(text)), chars),
        rate(sum(map(str.isupper, words)), n),
        rate(counts.most_common(1)[0][1], n), rate(sum(map(str.__eq__, words, words[1:])), n), len(counts) / n**0.9,
        rate(len(lines) - len(set(lines)), len(lines)), np.log1p(n / len(lines)), rate(text.count("."), n),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor of the covariance, log determinant."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray, float], ...]

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrink: float = 0.1) -> Discriminant:
        """From each class's row count, sum of statistics and sum of their outer products."""
        d, total = sums.shape[1], n.sum()
        means = sums / np.maximum(n, 1)[:, None]
        scatter = [s - k * np.outer(m, m) for k, m, s in zip(n, means, squares, strict=True)]
        pooled = sum(scatter) / max(total, 1)
        out = []
        for k, mean, own in zip(n, means, scatter, strict=True):
            own = own / max(k, 1)
            weight = max(shrink, d / (d + k))  # small classes lean on the pooled covariance
            mixed = (1 - weight) * own + weight * pooled
            mixed = (1 - shrink) * mixed + shrink * np.diag(np.diag(mixed)) + 1e-3 * np.eye(d)
            factor = np.linalg.cholesky(mixed)
            out.append((float(np.log((k + 1) / (total + 2))), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
        return cls(tuple(out))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of the second class. The difference of log densities is divided by the root of
        the number of statistics, as they depend on each other more than a normal distribution has it."""
        logs = [prior - (log_det + (((x - mean) @ inverse.T) ** 2).sum(axis=1)) / 2 for prior, mean, inverse, log_det in self.classes]
        return 1 / (1 + np.exp(-np.clip((logs[1] - logs[0]) / x.shape[1] ** 0.5, -700, 700)))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """doc_id and ``score``, the chance that a text is good, for every row of ``docs``.

    All labelled documents that ``learn`` admits are learned from, through sums that
    Spark adds up. Null texts count as empty; an empty text has all statistics zero.
    A class without labels gets the pooled distribution.
    """
    d = len(STATISTICS)

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(statistics)

    measured = docs.select(F.col(doc_id).alias("doc_id"), measure(text_of(text)).alias("x")).checkpoint()
    usable = labels.where(learn & F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), (F.col(label) == 1).cast("int").alias("good")).distinct()

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            for good, rows in batch.groupby("good"):
                x = np.stack(rows["x"])
                total[good] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pd.DataFrame({"good": np.repeat([0, 1], total.shape[1]), "at": np.tile(np.arange(total.shape[1]), 2), "v": total.ravel()})

    sums = np.zeros((2, 1 + d + d * d))
    learned = measured.join(usable, "doc_id").select("good", "x").mapInPandas(moments, "good int, at int, v double")
    for good, at, v in learned.groupBy("good", "at").agg(F.sum("v")).collect():  # 2 * (1 + d + d * d) rows
        sums[good, at] = v
    model = Discriminant.fit(sums[:, 0], sums[:, 1 : 1 + d], sums[:, 1 + d :].reshape(2, d, d))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return measured.select("doc_id", score("x").alias("score"))
