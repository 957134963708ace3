"""Main text of web pages by the best-scoring run of their tokens.

A page is a sequence of words and tags. Words score by the element that holds
them, tags score negative, and the contiguous region with the largest sum is the
main content; one linear scan finds it. The weights are learned from pages that
mark their content themselves with one ``article`` or ``main`` element: an element
that usually lies outside the marked region costs more, and its words count
against a region instead of for it. Menus, adverts and other asides are left out of
the text wherever they stand and count neither way.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import text_of, unused

#: Attributes up to the end of a tag; a quoted value may hold ">".
_ATTRIBUTES = r"""(?:[^"'>]++|"[^"]{0,65535}+"|'[^']{0,65535}+'|["'])*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b{_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][\w:-]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_CLASS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements inside a line of text; all others begin a new block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements and whole class names that are never part of an article, wherever they stand.
_ASIDE = set("nav header footer aside form menu dialog head select button svg".split())
_ASIDE_CLASS = re.compile(
    r"(?:(?:site|cookie|social|related)[_-])?"
    r"(?:ads?|advert\w*|banner|sidebar|comments?|respond|notices?|cookies?|consent|menu|nav\w*|breadcrumbs?|promo\w*|related|share|social|newsletter|subscribe|popup|footer|header)"
    r"(?:[_-](?:area|banner|bar|box|buttons?|links|list|menu|notice|posts|widget))?", re.I)
#: Elements that hold content: no class name makes them, or what they stand in, an aside.
_CONTENT = set("html body main article".split())
_SPACE = re.compile(r"\s+")
#: Weights that every task may hold at once, about 20 MB.
SHARED_WEIGHTS = 200_000


def _tokens(page: str) -> list[tuple[str, str, bool, bool]]:
    """(text, element, is_aside, begins_block) for each run of text, and ("", element, ...) for each tag.

    ``element`` names the innermost block element with its class. Unclosed elements end
    with their parent; as it is not known what belongs to them, they make no more than
    their first text an aside.
    """
    found: list[tuple[str, str, int, bool]] = []  # with the number of an element in place of is_aside
    parents, by_name, by_class, holds_content, closed = [0], [False], [False], [True], [True]
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    still_open: Counter = Counter()
    at, fresh = 0, True
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            found.append((page[at : m.start()], *stack[-1][1:], fresh))
            fresh = False
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in _INLINE:
            if name == "br":
                found.append((" ", *stack[-1][1:], fresh))
            continue
        fresh = True
        if m[2]:
            depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name) if still_open[name] else 0
            key = stack[depth][1] if depth else name
            found.append(("", "/" + key, stack[depth or -1][2], True))
            if depth:
                closed[stack[depth][2]] = True
                still_open.subtract(s[0] for s in stack[depth:])
                del stack[depth:]
            continue
        labels = {kind.lower(): (a or b or c).lower().split() for kind, a, b, c in reversed(_CLASS.findall(m[4]))}
        label = next((" ".join(labels[kind]) for kind in ("class", "id", "role") if labels.get(kind)), "")
        key = f"{name}.{label}" if label else name
        if name in ("p", "li", "tr", "td", "dt", "dd", "option") and stack[-1][0] == name:
            closed[stack.pop()[2]] = True
            still_open[name] -= 1
        element = len(parents)
        parents.append(stack[-1][2])
        by_name.append(name in _ASIDE)
        by_class.append(any(_ASIDE_CLASS.fullmatch(c) for names in labels.values() for c in names))
        closed.append(name in _VOID or m[4].endswith("/"))
        holds_content.append(name in _CONTENT)
        holder = parents[element]
        while name in _CONTENT and not holds_content[holder]:
            holds_content[holder] = True
            holder = parents[holder]
        found.append(("", key, element, True))
        if not closed[element]:
            stack.append((name, key, element))
            still_open[name] += 1
    if at < len(page):
        found.append((page[at:], *stack[-1][1:], fresh))
    aside, first_text = [False], set()
    for i in range(1, len(parents)):
        own = by_name[i] or (by_class[i] and not holds_content[i])
        aside.append(aside[parents[i]] or (own and closed[i]))
        if own and not closed[i]:
            first_text.add(i)
    tokens = []
    for text, key, element, begins in found:
        tokens.append((text, key, aside[element] or element in first_text, begins))
        if text:
            first_text.discard(element)
    return tokens


def _marked(tokens: list) -> tuple[int, int] | None:
    """The region that the page marks as its content, if it marks just one."""
    for name in ("article", "main"):
        begins = [i for i, t in enumerate(tokens) if not t[0] and t[1].split(".")[0] == name]
        ends = [i for i, t in enumerate(tokens) if not t[0] and t[1].split(".")[0] == "/" + name]
        if len(begins) == len(ends) == 1:
            return begins[0] + 1, ends[0]
    return None


def learn_weights(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """word, element, odds: log odds of lying inside the marked content for the words and the tags of every element, from all pages that mark it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch["page"]:
                tokens = _tokens(page)
                region = _marked(tokens)
                for i, (text, element, _, _) in enumerate(tokens if region else []):
                    seen[bool(text), element, region[0] <= i < region[1]] += len(text.split()) if text else 1
        yield pd.DataFrame([(*k, n) for k, n in seen.items() if n], columns=["word", "element", "inside", "n"])

    counted = pages.select(text_of(html_col).alias("page")).mapInPandas(count, "word boolean, element string, inside boolean, n bigint")
    sums = counted.groupBy("word", "element").agg(F.sum(F.expr("IF(inside, n, 0)")).alias("inside"), F.sum(F.expr("IF(inside, 0, n)")).alias("outside"))
    return sums.select("word", "element", F.expr("ln((inside + 0.5D) / (outside + 0.5D))").alias("odds"))


def weights_by_page(pages: DataFrame, weights: DataFrame, html_col: str = "html") -> DataFrame:
    """_page, the MD5 of a page, and _weights, those of ``weights`` that are for its elements."""

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [(key, *one) for key, page in zip(batch["_page"], batch["page"], strict=True) for one in {(bool(t[0]), t[1]) for t in _tokens(page)}]
            yield pd.DataFrame(own, columns=["_page", "word", "element"])

    read = pages.select(F.md5(text_of(html_col)).alias("_page"), text_of(html_col).alias("page"))
    own = read.mapInPandas(elements, "_page string, word boolean, element string").distinct()
    weighed = own.join(weights, ["word", "element"])
    return weighed.groupBy("_page").agg(F.collect_list(F.struct("word", "element", "odds")).alias("_weights"))


def extract(page: str, weights: dict[tuple[bool, str], float]) -> str:
    """The main text of one page: blocks joined by line feeds, empty if no region scores above zero."""
    tokens = _tokens(page)
    best, total, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, (text, element, aside, _) in enumerate(tokens):
        odds = weights.get((bool(text), element))
        if aside:
            score = 0.0  # left out of the text anyway, so it must not split an article
        elif text:
            score = len(text.split()) * (-1.0 if odds is not None and odds < 0 else 1.0)
        else:
            score = -0.01 if odds is None or odds >= 0 else 5 * odds
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, region = total, (begin, i + 1)
    blocks: list[str] = []
    for text, _, aside, fresh in tokens[slice(*region)]:
        if text and not aside:
            if fresh or not blocks:
                blocks.append("")
            blocks[-1] += text
    cleaned = (_SPACE.sub(" ", html.unescape(b)).strip() for b in blocks)
    return "\n".join(b for b in cleaned if b)


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text", shared_weights: int = SHARED_WEIGHTS) -> DataFrame:
    """``pages`` with the main text of each page in ``name``. Null and empty pages give an empty text.

    Rows stay as they are, repeated ones too; a column already called ``name`` is
    replaced. Only elements that mostly lie outside the content have a say. If they are
    no more than ``shared_weights``, every task gets them all; otherwise each page is
    joined with its own, which gives the same texts but moves the pages.
    """
    weights = learn_weights(pages, html_col).where("odds < 0").checkpoint()
    some = weights.limit(shared_weights + 1).collect()
    if len(some) <= shared_weights:
        known = {(word, element): odds for word, element, odds in some}

        @F.pandas_udf("string")
        def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield batch.map(lambda page: extract(page, known))

        return pages.withColumn(name, text(text_of(html_col)))

    @F.pandas_udf("string")
    def text_by_own(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = zip(*batch, strict=True)
            yield pd.Series([extract(page, {} if odds is None else dict(zip(zip(words, elements), odds))) for page, words, elements, odds in rows], dtype=object)

    key, found = unused([*pages.columns, name], "page_key"), unused([*pages.columns, name], "page_weights")
    own = weights_by_page(pages, weights, html_col).select(F.col("_page").alias(key), F.col("_weights").alias(found))
    keyed = pages.withColumn(key, F.md5(text_of(html_col))).join(own, key, "left")
    parts = [F.col(f"{found}.{c}") for c in ("word", "element", "odds")]
    return keyed.withColumn(name, text_by_own(text_of(html_col), *parts)).drop(key, found)
