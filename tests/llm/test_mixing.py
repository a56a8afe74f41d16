"""Mixing against an exact water level found by trying every set of capped sources."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations

import pytest
from tests.llm.rows import WORD, corpus, sentence

from ledgerlake.llm import mixing


def _targets(sizes: dict, weights, most: int) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total = sum(sizes.values())
    for k in range(len(names) + 1):
        for capped in combinations(names, k):
            rest = [s for s in names if s not in capped]
            level = Fraction(total - most * sum(sizes[s] for s in capped), sum(weight[s] for s in rest) or 1)
            fits = all(level * weight[s] <= most * sizes[s] for s in rest)
            if fits and all(level * weight[s] >= most * sizes[s] for s in capped):
                return {s: most * sizes[s] if s in capped else level * weight[s] for s in names}
    raise AssertionError("no level fits")


def _documents(spark):
    import random

    rng = random.Random(8)
    words = {"z": 2000, "é": 40, "a": 900, "b": 15, None: 300, "": 30, "c": 0}
    rows = []
    for source, size in words.items():
        left = size
        while left > 0:
            n = min(left, rng.randint(1, 40))
            rows.append((len(rows), "\n " + sentence(rng, n) + " ", source))
            left -= n
    rows += [(len(rows), None, "c"), (len(rows) + 1, " \t", "c"), (len(rows) + 2, "", "z")]
    return words, rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("most", [1, 3])
def test_targets_and_words_taken(spark, most):
    sizes, rows, docs = _documents(spark)
    want = _targets(sizes, (1, 2, 3), most)
    got = mixing.mix(docs, most=most).collect()
    source = {i: s for i, _, s in rows}
    assert sorted(r["doc_id"] for r in got) == sorted(source)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(float(want[s]))
        assert 0 <= r["taken"] <= most * r["size"]
        assert r["taken"] == r["whole"] * r["size"] + r["part"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= Fraction(1, 2) for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix(docs.repartition(3), most=most).collect()))


def test_mixed_texts_hold_the_words_taken(spark):
    _, rows, docs = _documents(spark)
    taken = mixing.mix(docs)
    words = {r["doc_id"]: r["taken"] for r in taken.collect()}
    text = {i: t for i, t, _ in rows}
    count = dict.fromkeys(words, 0)
    for r in mixing.repeated_texts(docs, taken).collect():
        assert text[r["doc_id"]].startswith(r["text"])
        count[r["doc_id"]] += len(re.findall(WORD, r["text"]))
    assert count == words


def test_odd_and_empty_tables(spark):
    texts, docs = corpus(spark)
    assert mixing.mix(docs.unionByName(docs)).count() == 2 * len(texts)
    assert mixing.mix(docs.limit(0)).count() == 0
