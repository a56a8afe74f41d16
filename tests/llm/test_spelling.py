"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from tests.llm.rows import corpus

from ledgerlake.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _words() -> dict[str, int]:
    """Invented words and their misspellings, some of them very long or in a chain."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzéàÿ÷"
    made = {"".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 6, 9, 32, 33, 400]))) for _ in range(120)}
    for word in sorted(made):
        for _ in range(3):
            i = rng.randrange(len(word) + 1)
            made.add(word[:i] + rng.choice(letters) + word[i + rng.randint(0, 1) :])
            made.add(word[: i - 1] + word[i:] or "a")
    counts = {w: rng.choice([5, 6, 30, 30, 150, 1000]) for w in sorted(made)}
    return counts | {"chainn": 5, "chain": 25, "chai": 125, "cha": 625, "aaaaaa": 5, "aaaaa": 5, "aaaaaaa": 25}


def test_forms_match_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROWS", 500)
    words = _words()
    rows = [(n, w, "x") for w, n in words.items()] + [(7, None, "x")]
    got = spelling.spelling_forms(spark.createDataFrame(rows, "n int, word string, form string")).collect()
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 5 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    want = {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert root("chainn") == "cha"


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_vocabulary_counts_runs_of_letters(spark):
    texts, docs = corpus(spark)
    odd = spark.createDataFrame([(99, "Élan ÉLAN élan ab1CD×ÿ\nAB " * 3), (100, None)], "doc_id long, text string")
    counts: dict[str, int] = {}
    for text in [*texts, odd.first()["text"]]:
        for run in re.findall(spelling.LETTERS, text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            counts[word] = counts.get(word, 0) + 1
    got = spelling.vocabulary(spelling.word_runs(docs.select("doc_id", "text").unionByName(odd)), 2, 3)
    assert {r["word"]: r["n"] for r in got.collect()} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 2}


def test_code_points_of_words():
    points, offsets = spelling.latin(pa.array(["aÿ", "", "é÷z"]))
    assert points.tolist() == [97, 255, 233, 247, 122] and np.array_equal(offsets, [0, 2, 2, 5])
