"""Removal of repeated byte strings, against a brute-force search."""

import hashlib
import random

from salesmart.llm.repeated_spans import WINDOW, remove_repeated_spans


def brute_force(docs):
    """Rows by id; every string of ``WINDOW`` bytes is looked up among all earlier ones."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - WINDOW + 1):
            string = data[i : i + WINDOW]
            if string in seen:
                gone[i : i + WINDOW] = [True] * WINDOW
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def found(spark, docs):
    rows = remove_repeated_spans(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows}


def test_matches_brute_force(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join(rng.choice(["alpha", "béta", "gamma", "delta", "straße", "zeta"]) + str(rng.randrange(99)) for _ in range(n))

    passage, longer = words(25), words(80)
    docs = [(1, None), (2, ""), (3, "short"), (4, "x" * 99), (5, "x" * 350), (6, "x" * 100)]
    docs += [(10 + i, f"{words(rng.randrange(40))} {passage} {words(rng.randrange(40))}") for i in range(12)]
    docs += [(30, longer), (31, longer), (32, longer[7:]), (33, longer[:150] + "!" + longer[150:]), (34, longer + " " + longer)]
    docs += [(40, "ab" * 200), (41, "b" + "ab" * 90)]
    assert found(spark, docs) == brute_force(docs)


def test_rows_without_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(40))
    assert {k: v[1] for k, v in found(spark, [(None, text), (1, text)]).items()} == {None: 0, 1: len(text)}
    assert found(spark, []) == {}
