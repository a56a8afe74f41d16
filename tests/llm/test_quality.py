"""Line labels and severity grades: counts by brute force, held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from tests.llm.rows import SCHEMA, WORD, corpus, sentence

from ledgerlake.llm import line_labels, toxicity


def test_counts(spark):
    texts, docs = corpus(spark)
    got = line_labels.read_lines(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert got.n_words[i] == len(words)
        assert got.word_chars[i] == sum(map(len, words))
        assert got.n_dup_lines[i] == len(lines) - len(set(lines))
        assert got.n_repeat_words[i] == len(covered)


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(4)
    counts = [0, 1, 5, 3, 7]
    first = np.concatenate([[0], np.cumsum(counts)])
    scores, transition = rng.normal(size=first[-1]), rng.normal(size=(2, 2))
    got = line_labels.viterbi(scores, first, transition)
    for a, b in zip(first, first[1:]):
        def total(labels, own=scores[a:b]):
            return sum(s for s, y in zip(own, labels) if y) + sum(transition[p] for p in zip(labels, labels[1:]))

        if b > a:
            assert np.isclose(total(got[a:b]), max(total(y) for y in product((0, 1), repeat=int(b - a))))


def labelled(spark, seed: int, bad: str):
    """Invented good texts, and texts spoilt by ``bad``, half of them labelled."""
    rng = random.Random(seed)
    rows = []
    for i in range(240):
        lines = [sentence(rng, 14).capitalize() + "." for _ in range(4)]
        if spoilt := i % 3 == 0:
            lines = [line.replace(" ", f" {bad} ", 2) if bad.isalpha() else line.upper().replace(" ", bad) for line in lines]
        rows.append((i, "\n".join(lines), None, None, None, None, None, None, int(spoilt)))
    docs = spark.createDataFrame(rows, SCHEMA + ", spoilt int")
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "1 - spoilt AS quality", "spoilt AS toxic")
    return docs, labels


def test_spoilt_documents_go(spark):
    docs, labels = labelled(spark, 1, " | ")
    got = line_labels.judge_documents(docs, line_labels.fit_lines(docs, labels))
    assert got.join(docs, "doc_id").where("kept = (spoilt = 1)").count() == 0


def test_severity_on_held_out_documents(spark):
    docs, labels = labelled(spark, 2, "vileword")
    model = toxicity.fit_severity(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = toxicity.grade_documents(docs, model)
    assert got.where("toxic != (spoilt = 1)").count() == 0


def test_ordinal_fit_is_the_best_on_a_grid():
    # Texts without and with the only word, by grade 0 to 2.
    counts = np.array([[30, 6, 2], [5, 9, 14]])
    rows = [np.zeros(has, np.int64) for has in (0, 1) for _ in range(counts[has].sum())]
    grades = np.concatenate([np.repeat(np.arange(3), c) for c in counts])
    share = counts * np.array([0.5 / counts[:, 0].sum(), *[0.5 / counts[:, 1:].sum()] * 2])

    def loss(weight, first, second, ridge=0.02):
        total = ridge / 2 * weight**2
        for has in (0, 1):
            below = [0.0, *[1 / (1 + np.exp(has * weight - cut)) for cut in (first, second)], 1.0]
            for k in range(3):
                total = total - share[has, k] * np.log(below[k + 1] - below[k])
        return total

    (weight,), (first, second) = toxicity.fit_ordinal(rows, grades, 1)
    w, a, gap = np.meshgrid(np.linspace(-1, 6, 71), np.linspace(-3, 4, 71), np.linspace(0.05, 5, 71))
    assert loss(weight, first, second) < loss(w, a, a + gap).min() + 1e-4


def test_grades_follow_the_labels_of_other_texts():
    """Texts with word 0 are always toxic, with word 1 mostly, with word 2 as often as not."""
    rows, toxic = [], []
    for word, bad, good in ((0, 40, 0), (1, 40, 5), (2, 40, 40), (3, 0, 205)):
        rows += [np.array([word])] * (bad + good)
        toxic += [1] * bad + [0] * good
    order = np.random.default_rng(1).permutation(len(rows))
    rows, toxic = [rows[i] for i in order], np.array(toxic)[order]
    grades = toxicity.held_out_grades(rows, toxic, 400)  # most words of the vocabulary don't occur
    assert (grades[toxic == 0] == 0).all()
    got = {(int(r[0]), int(g)) for g, r, t in zip(grades, rows, toxic) if t}
    assert got == {(0, 3), (1, 2), (2, 1)}
    # Nothing to learn from the others: all toxic texts are alike.
    assert toxicity.held_out_grades(rows[:3], np.array([1, 1, 1]), 4).tolist() == [1, 1, 1]


def test_odd_rows(spark):
    texts, docs = corpus(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = line_labels.judge_documents(docs, line_labels.fit_lines(docs, none))
    assert judged.count() == len(texts)
    assert judged.where("n_words = 0 AND kept").count() == 0
    graded = toxicity.grade_documents(docs, toxicity.fit_severity(docs, none))
    assert graded.where("NOT toxic").count() == len(texts)
