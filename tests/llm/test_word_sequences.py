"""Byte pairs, periodic runs and collocations on small tables, against a public library and plain searches."""

import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from salesmart.llm import byte_pairs, collocations, periodic_runs

DOCS = "doc_id bigint, text string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no tokenizer")

TEXTS = [
    None, "", " ", "a  b", "a   b ", "tabs\t\n  and lines\n\n next", "don't we'LL I'm", "é東京 ԯ՘ ١٢٣ ½² 👩‍👩‍👧", "x" * 5000 + " " * 70,
    "<|endoftext|> is a name <|endoftext|><|endoftext|>", "the same words", "the same words", "\x1c\x85 odd blanks\x00",
]


@needs_tokenizer
def test_ids_and_texts_are_those_of_the_library(spark):
    from tokenizers import Tokenizer

    pick = random.Random(1)
    texts = TEXTS + ["".join(pick.choice(" \n\tab'stre1.é東,  ") for _ in range(pick.randint(0, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], DOCS + ", ids string")
    encoded = byte_pairs.encode_texts(docs, TOKENIZER)
    rows = {r["doc_id"]: r for r in byte_pairs.decode_texts(encoded, TOKENIZER, name="decoded").collect()}
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[i]["ids"]), "<u4").tolist() == ids
        assert rows[i]["decoded"] == plain.decode(ids, skip_special_tokens=False) == (text or "")
    both = byte_pairs.encode_texts(docs, TOKENIZER, decoded="again")
    assert {r["doc_id"]: (r["ids"], r["again"]) for r in both.collect()} == {i: (r["ids"], r["decoded"]) for i, r in rows.items()}
    assert byte_pairs.encode_texts(docs.limit(0), TOKENIZER).collect() == []


@needs_tokenizer
def test_any_ids_decode_as_in_the_library():
    from tokenizers import Tokenizer

    ids = np.random.default_rng(0).integers(0, 50_257, 500).astype("<u4")
    assert byte_pairs.BytePairs(TOKENIZER).decode(ids.tobytes()) == Tokenizer.from_file(TOKENIZER).decode(ids.tolist(), skip_special_tokens=False)


@needs_tokenizer
def test_many_different_words_are_merged_once(monkeypatch):
    pairs = byte_pairs.BytePairs(TOKENIZER)
    texts = [" ".join(f"w{chr(97 + i % 26)}{i:x}" for i in range(k, k + 60_000)) for k in range(0, 240_000, 60_000)]  # made-up words
    first = pairs.encode(texts)
    merged = []
    monkeypatch.setattr(pairs, "_learn_words", merged.extend)
    assert pairs.encode(texts) == first
    assert not merged


def all_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if stop > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_over_all_periods():
    for n in range(11):
        for words in product("ab", repeat=n):
            assert periodic_runs.find_runs(words, 2, 2) == all_runs(words, 2, 2)
    pick = random.Random(2)
    for _ in range(2000):
        words = [pick.randrange(3) for _ in range(pick.randint(1, 80))]
        period, start = pick.randint(1, 15), pick.randrange(len(words))
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        runs = periodic_runs.find_runs(words)
        assert runs == all_runs(words, 6, 4)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert periodic_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in repeated]


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "a b", "so so so so so so on", "x " * 100_000, "a b\ta b\na b a b c", "a b\ta b\na b a b c"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], DOCS + ", Runs int")
    rows = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.with_runs(docs).collect()}
    pairs = ([(0, 8, 2)], "a b c")
    assert rows == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "a b"), 4: ([(0, 6, 1)], "so on"), 5: ([(0, 100_000, 1)], "x"), 6: pairs, 7: pairs}
    assert periodic_runs.with_runs(docs.limit(0)).collect() == []


def plain_collocations(docs, min_count):
    """group, phrase, a, l, r, n, score, counted without any hash or shard."""
    counts = {}
    for text, group in docs:
        of_group = counts.setdefault("und" if group is None else group, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for part in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", part)
            of_group[()] += len(words)
            of_group.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for group, times in counts.items():
        frequent = {p: a for p, a in times.items() if len(p) > 1 and a >= min_count}
        for p, a in frequent.items():
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * k >= a for q, k in frequent.items()):
                score, _, left, right = min((10**6 * a * a // (times[p[:k]] * times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
                yield group, " ".join(p), a, left, right, times[()], score


@pytest.mark.parametrize("table_bits", [18, 27])
def test_collocations_match_a_plain_count(spark, table_bits):
    pick = random.Random(3)
    vocabulary = ["New", "york", "city", "the", "of", "É", "état", "a\x00b", "x-y"]
    docs = [("".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(pick.randint(0, 60))), pick.choice(["en", "en", None, ""])) for _ in range(400)]
    docs += [(None, "en"), ("", "fr"), ("one rare phrase", "fr"), *[("same row again", "de")] * 12]
    table = spark.createDataFrame([(t, g, 1, "x") for t, g in docs], "text string, lang string, n int, phrase string").repartition(7)
    counts = collocations.count_phrases(table, table_bits=table_bits).checkpoint()
    scored = collocations.score_collocations(counts)
    assert sorted(map(tuple, scored.collect())) == sorted(plain_collocations(docs, 10))
    best = collocations.best_collocations(scored, 3).where("group = 'en'").orderBy("rank").collect()
    wanted = sorted((r for r in plain_collocations(docs, 10) if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:3]
    assert [(r["rank"], r["phrase"]) for r in best] == [(i + 1, r[1]) for i, r in enumerate(wanted)]


def test_collocations_of_an_empty_table(spark):
    counts = collocations.count_phrases(spark.createDataFrame([], "text string, lang string"))
    assert counts.collect() == [] and collocations.score_collocations(counts).collect() == []


def test_products_beyond_64_bits_stay_exact(spark):
    big = 10**12
    counts = spark.createDataFrame([("en", "", 0, 9 * big), ("en", "a", 1, 3 * big), ("en", "b", 1, 2 * big), ("en", "a b", 2, big + 7)], "group string, phrase string, words int, n bigint")
    assert collocations.score_collocations(counts).first()["score"] == 10**6 * (big + 7) ** 2 // (6 * big * big)
