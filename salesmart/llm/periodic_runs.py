"""Periodic runs: stretches of a text that repeat the same few words over and over.

Words arrive one at a time. Whenever a block of 1, 2, 4, ... words is complete, a
catcher keeps it and compares it with the words that arrive at a distance for which
no smaller and no larger block is in charge: 2 blocks less one word up to 4 blocks
less two. Every square, a word sequence repeated at once, holds a whole block of the
right size in its first half, so some catcher meets it. From then on the comparison
at that distance advances with each word until one differs: squares one word apart
have merged into a run. Two catchers a size watch each word, so a text costs its
length times the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_of

MIN_WORDS = 6
MIN_REPEATS = 4

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def find_runs(words: list, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run by start, then period.

    A run has ``period`` as its smallest period, holds it ``min_repeats`` times (2 at
    least) and ``min_words`` words, and no neighbouring word continues it.
    """
    runs: list[tuple[int, int, int]] = []
    going: dict[int, int] = {}  # period of each comparison that still holds: where its stretch starts
    last: dict = {}

    def end(period: int, stop: int) -> None:
        start = going.pop(period)
        if stop - start >= max(min_words, min_repeats * period):
            runs.append((start, stop - start, period))

    def catch(block: int, size: int, i: int) -> None:
        """Start a comparison if the last ``size`` words equal the block. Multiples of a period that holds since before the block are no smallest periods."""
        period = i - size + 1 - block
        if any(period % p == 0 and start <= block for p, start in going.items()) or words[block : block + size] != words[i - size + 1 : i + 1]:
            return
        while block and words[block - 1] == words[block - 1 + period]:
            block -= 1
        going[period] = block

    for i, pair in enumerate(pairwise([None, *words])):
        word = pair[1]
        if going:
            for period in [p for p in going if words[i - p] != word]:
                end(period, i)
        if pair[0] == word and i:
            catch(i - 1, 1, i)
        if i > 1 and words[i - 2] == word:
            catch(i - 2, 1, i)
        seen = last.get(pair)
        last[pair] = i
        if seen is None:  # no block of two words or more can end here
            continue
        size = 2
        while 4 * size - 2 < i - seen:  # no period is shorter than the way back to the same two words
            size *= 2
        least = min(going, default=len(words))
        while (first := i - 3 * size + 2) >= 0:
            later = first & -size  # of the two blocks whose catchers watch this word
            if size >= least and later - size >= going[least]:  # inside a run, blocks recur at multiples of its period only
                size *= 2
                continue
            if words[later + size - 1] == word and words[later] == words[i - size + 1]:
                catch(later, size, i)
            if later and words[later - 1] == word and words[later - size] == words[i - size + 1]:
                catch(later - size, size, i)
            size *= 2
    for period in [*going]:
        end(period, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period of each run; a word goes if any run repeats it."""
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        if stop > at:
            kept += words[at : max(at, start)]
            at = stop
    return kept + words[at:]


def with_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start, then period) and ``collapsed``, the text without its repeats.

    Words are parted by white space and joined by one blank in ``collapsed``. A null
    or empty text has no runs and collapses to an empty text. Rows stay as they are,
    repeated ones too; columns already called ``runs`` or ``collapsed`` are replaced.
    """

    @F.pandas_udf(RUNS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for texts in batches:
            found, left = [], []
            for words in (t.encode().split() for t in texts):  # bytes part at exactly the six blanks
                runs = find_runs(words, min_words, min_repeats)
                found.append([dict(zip(names, run, strict=True)) for run in runs])
                left.append(b" ".join(collapse(words, runs) if runs else words).decode())
            yield pd.DataFrame({"runs": found, "collapsed": left})

    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = docs.withColumn("runs", find(text_of(text)))
    return found.select(*kept, F.col("runs.collapsed").alias("collapsed"), F.col("runs.runs").alias("runs"))
