"""Deduplication of documents, lines, strings and passages against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.llm.rows import WORD, corpus

from ledgerlake.llm import connect, exact_dedup, near_dedup, repeats


def groups_of(links, ids):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(spark, keep):
    texts, docs = corpus(spark)
    members = defaultdict(list)
    for i, text in enumerate(texts):
        members[text or ""].append(i)
    pick = max if keep == "largest" else min
    want = {
        (i, pick(ids), len(ids), i == pick(ids), sha256(text.encode()).hexdigest())
        for text, ids in members.items()
        for i in ids
    }
    got = exact_dedup.exact_groups(docs, keep=keep)
    assert {tuple(r) for r in got.collect()} == want
    assert exact_dedup.deduplicated(docs, got).columns == docs.columns


def test_one_text_over_many_ranges(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")
    got = exact_dedup.exact_groups(docs)
    assert got.where("keep_id = 0 AND group_size = 3000").count() == 3000
    assert got.where("kept").count() == 1


def test_rows_loaded_twice_are_kept_once(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "b"), (3, "a"), (4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep, want in (("smallest", [(1, "a"), (3, "b"), (4, "c")]), ("largest", [(3, "a"), (3, "b"), (4, "c")])):
        groups = exact_dedup.exact_groups(docs, keep=keep)
        assert groups.count() == len(rows) and groups.where("kept").count() == 3
        assert sorted(tuple(r) for r in exact_dedup.deduplicated(docs, groups).collect()) == want


def test_near_groups(spark):
    texts, docs = corpus(spark)
    bags = []
    for text in texts:
        words = WORD.findall(text or "")
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter())
    links = []
    for a, b in combinations(range(len(texts)), 2):
        common, both = (bags[a] & bags[b]).total(), bags[a].total() + bags[b].total()
        if common and common >= 0.8 * (both - common):
            links.append((a, b))
    got = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(docs).collect()}
    assert got == groups_of(links, range(len(texts)))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = np.sort(rng.integers(0, 2**63, 80).astype(np.uint64))
    a = rng.integers(1, 9, 80)
    b = np.maximum(a + rng.integers(-2, 3, 80), 1)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    signs = near_dedup.bag_minhash(np.tile(elements, 2), np.concatenate([a, b]), np.array([0, 80, 160]), 4000)
    assert abs((signs[0] == signs[1]).mean() - want) < 0.03


def test_signatures_are_made_from_small_blocks():
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(4000)) for i in range(60)])
    batch = pa.record_batch([pa.array(range(60)), texts], ["id", "text"])
    sizes = [part.num_rows for part in near_dedup._signed(iter([batch]))]
    assert sum(sizes) == 60 and max(sizes) * len(texts[0].as_py()) < 1 << 20


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 3), (20, 21), (30, 31), (31, 29), *((100 + i, 101 + i) for i in range(40))]
    got = connect.components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in got.collect()} == groups_of(links, {x for p in links for x in p})


def test_links_far_from_all_leaders_are_found(spark):
    keys = spark.range(30).selectExpr("id", "1L AS key")
    sketches = spark.range(30).selectExpr("id", "0 AS sketch")
    links, groups = connect.linked(keys, sketches, lambda a, b: a == b, lambda pairs: pairs.where("a = 28 AND b = 29"))
    assert [tuple(r) for r in links.collect()] == [(28, 29)]
    assert {tuple(r) for r in groups.collect()} == {(28, 28), (29, 28)}


def test_members_of_a_large_group_are_not_listed_pair_by_pair(spark):
    # Three families under one key, one of them far from all others but for a single pair.
    sets = {i: {*range(1000 * (i % 3), 1000 * (i % 3) + 40), 10_000 + i} for i in range(90)}
    sets[90] = {*range(36), *range(20_000, 20_008)}
    sets[91] = {*range(30), *range(20_000, 20_014)}
    rows = [(i, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    elements = spark.createDataFrame(rows, "id long, elements binary")
    keys, sketches = (elements.selectExpr("id", f"0L AS {name}") for name in ("key", "sketch"))
    tested = []

    def verify(pairs):
        tested.append(pairs.count())
        return connect.similar_pairs(pairs, elements, 0.75)

    links, groups = connect.linked(
        keys, sketches, lambda a, b: a == b, verify, lambda members: connect.links_within(members, elements, 0.75)
    )
    near = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    assert {r["id"]: r["component"] for r in groups.collect()} == groups_of(near, sets)
    assert {tuple(r) for r in links.collect()} <= set(near)
    assert sum(tested) < len(sets) and links.count() < 2 * len(sets)


def test_parts_of_a_large_group_are_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(connect, "BLOCK_ELEMENTS", 50)
    sets = {i: {*range(i, i + 20)} for i in range(40)}
    rows = [(i, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    elements = spark.createDataFrame(rows, "id long, elements binary")
    members = elements.selectExpr("1L AS key", "id", "id AS component")
    found = [tuple(r) for r in connect.links_within(members, elements, 0.9).collect()]
    assert set(groups_of(found, sets).values()) == {0}


def test_repeated_strings(spark):
    texts, docs = corpus(spark)
    seen: set[bytes] = set()
    want = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own, gone = [data[j : j + 50] for j in range(len(data) - 49)], bytearray(len(data))
        for j, s in enumerate(own):
            if s in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        want[i] = kept, len(data), sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run)
    got = {r["doc_id"]: tuple(r)[1:] for r in repeats.without_repeats(docs).collect()}
    assert {i: (bytes(k), *rest) for i, (k, *rest) in got.items()} == want


def test_runs_of_suffixes_are_gone_before_texts_are_cut(spark):
    _, docs = corpus(spark)
    plan = repeats.without_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroups" not in plan


def test_repeat_groups_have_all_occurrences(spark):
    string = "0123456789" * 4 + "abcdefghijklmnopqrst"
    rows = [(1, "xx" + string), (2, "y" + string + "z"), (5, string), (7, None)]
    found = repeats.repeat_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["start"]) for r in found) == [(1, 2), (2, 1), (5, 0)]


def test_slots_of_similar_pairs_are_counted_from_packed_bits(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, (20, near_dedup.SLOTS)).astype(np.uint64)
    b = np.where(rng.random(a.shape) < 0.8, a, a + np.uint64(1))
    rows = list(zip(near_dedup.packed_slots(a).tolist(), near_dedup.packed_slots(b).tolist(), (a != b).sum(axis=1).tolist()))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, n int")
    assert found.where(near_dedup.slots_differing(F.col("a"), F.col("b")) != F.col("n")).isEmpty()
    assert near_dedup.least_shared(1.0) == near_dedup.SLOTS
    assert near_dedup.least_shared(0.0) == 0


def test_steps_leave_only_stored_results(spark):
    from ledgerlake.llm.tables import Steps, stored

    setting = Steps._FREE_SHUFFLES
    before = spark.conf.get(setting)
    with Steps(spark) as steps:
        kept = steps.keep(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
        file = kept.inputFiles()[0].removeprefix("file://")
        result = stored(kept.where("k < 3"))
        assert os.path.exists(file) and spark.conf.get(setting) == "true"
    assert result.count() == 3 and not os.path.exists(file)
    assert spark.conf.get(setting) == before
