"""Spelling variants: words that differ by one character, grouped by form.

Words one edit apart have nearly the same letters: whatever the edit, at most one
group of letters counts one more and at most one counts one less.  Words are
arranged in a trie by their counts of successive letter groups, and a search
descends it with one surplus and one deficit to spend.  The first levels of the
trie are keys that Spark deals words out by, the others are built inside tasks.
Words met at a leaf are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.texts import utf8

# Letters are dealt to groups by code point; this many levels, the first of them as keys.
GROUPS, KEY_GROUPS = 12, 7
# Rows of whole keys searched together, and pairs compared together.
ROWS, PAIRS = 200_000, 500_000
# Words up to this length are compared in bulk.
SHORT = 32
_WEIGHTS = np.random.default_rng(11).integers(1, 1 << 63, KEY_GROUPS, np.int64)

LETTERS = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "".join(map(chr, range(65, 91)))


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, A to Z in lower case: one row
    (``doc_id``, ``word``) for each time it occurs.  Null texts have none."""
    lower = F.translate(F.col(text_col), _CAPITALS, _CAPITALS.lower())
    runs = F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_length`` characters that occur ``min_count`` times
    or more, and how often: (``word``, ``n``)."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each row of ``words`` (distinct ``word``, count ``n``; other columns are
    not read): ``form``, the most frequent word one edit away (the first in
    code-point order of equally frequent ones) if it is at least ``ratio`` times as
    frequent, with its count ``form_n``; ``root``, where following forms ends (the
    word itself without a form); and ``n_near``, the number of words one edit away.

    Null words are left out and an empty table gives no rows.  Words may be of
    any length, but all characters must be below U+0100.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")))
    near = (
        words.mapInArrow(_entries, "key long, home boolean, surplus int, deficit int, word string, n long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _near(batches, ratio), "word string, near long, form string, form_n long")
    )
    # Least first: the greatest count, then the first word.
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("rank"), "form")))
    near = near.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.col("best.form").alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            (-F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Where following ``root`` from each word ends.  Each round doubles the steps
    taken; counts grow with every step, so no path returns."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(onward, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return steps


def _group_counts(words: pa.Array) -> np.ndarray:
    """How many letters of each group each word has."""
    data, offsets = latin(words)
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    return np.bincount(owner * GROUPS + data % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def latin(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points below U+0100 of all words, and where each word begins."""
    data, offsets = utf8(words)
    follows = (data & 0xC0) == 0x80
    first = np.flatnonzero(~follows)
    points = data[first].astype(np.uint8)
    wide = np.flatnonzero(points >= 0x80)
    points[wide] = ((points[wide] & 3) << 6) | (data[first[wide] + 1] & 0x3F)
    return points, np.searchsorted(first, offsets)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word at its own key, and as a search at each key one surplus, or one
    surplus and one later deficit, away.  So every pair meets at one key."""
    for batch in batches:
        counts = _group_counts(batch.column("word"))[:, :KEY_GROUPS]
        own = counts @ _WEIGHTS
        every = np.arange(batch.num_rows)
        moves = [(every, 0, True, 1, 1)]
        for i in range(KEY_GROUPS):
            moves.append((every, _WEIGHTS[i], False, 0, 1))
            moves += [
                (np.flatnonzero(counts[:, j]), _WEIGHTS[i] - _WEIGHTS[j], False, 0, 0) for j in range(i + 1, KEY_GROUPS)
            ]
        for rows, shift, home, surplus, deficit in moves:
            if len(rows):
                n = len(rows)
                moved = batch.take(pa.array(rows))
                fixed = [
                    pa.repeat(pa.scalar(home), n),
                    pa.repeat(pa.scalar(surplus, pa.int32()), n),
                    pa.repeat(pa.scalar(deficit, pa.int32()), n),
                ]
                yield pa.record_batch(
                    [pa.array(own[rows] + shift), *fixed, moved.column("word"), moved.column("n")],
                    names=["key", "home", "surplus", "deficit", "word", "n"],
                )


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables of about ``ROWS`` that split no key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= ROWS:
            keys = batch.column("key").to_numpy()
            last = held[-1].column("key")[-1].as_py()
            cut = int(np.argmax(keys != last)) if keys[-1] != last else len(keys)
            if cut < len(keys):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _near(batches: Iterator[pa.RecordBatch], ratio: int) -> Iterator[pa.RecordBatch]:
    """For each word: how many words one edit away it met, and the best form of them."""
    for table in _whole_keys(batches):
        table = table.combine_chunks()
        words = table.column("word").combine_chunks()
        count = table.column("n").to_numpy()
        found = [np.zeros((2, 0), np.int64)]
        found += [pair[:, _one_edit(words, *pair)] for pair in _candidates(table, words)]
        a, b = np.concatenate(found, axis=1)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        near = np.bincount(a, minlength=len(words))
        rows = np.flatnonzero(near)
        form = np.full(len(words), -1)
        better = count[b] >= ratio * count[a]
        a, b = a[better], b[better]
        place = np.empty(len(words), np.int64)
        place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        # The last one written stays: the most frequent, then the first word.
        order = np.lexsort([-place[b], count[b]])
        form[a[order]] = b[order]
        chosen = pa.array(form[rows], mask=form[rows] < 0)
        yield pa.record_batch(
            [words.take(pa.array(rows)), pa.array(near[rows]), words.take(chosen), pa.array(count).take(chosen)],
            names=["word", "near", "form", "form_n"],
        )


def _candidates(table: pa.Table, words: pa.Array) -> Iterator[np.ndarray]:
    """Pairs of rows whose letter groups allow one edit, found by descending the trie
    of the rows that are at home with one surplus and one deficit to spend."""
    home = table.column("home").to_numpy()
    levels = np.column_stack([table.column("key").to_numpy(), _group_counts(words)[:, KEY_GROUPS:]])
    at_home = np.flatnonzero(home)
    if not len(at_home):
        return
    at_home = at_home[np.lexsort(levels[at_home].T[::-1])]
    entries = levels[at_home]
    # A node is known by the first entry below it; ``ends`` has the entry behind its last.
    starts_at = [_node_starts(entries[:, : depth + 1]) for depth in range(entries.shape[1])]
    key_starts = starts_at[0]
    spot = np.searchsorted(entries[key_starts, 0], levels[:, 0])
    spot = np.minimum(spot, len(key_starts) - 1)
    query = np.flatnonzero(entries[key_starts[spot], 0] == levels[:, 0])
    node = key_starts[spot[query]]
    surplus = table.column("surplus").to_numpy()[query]
    deficit = table.column("deficit").to_numpy()[query]
    for depth in range(1, entries.shape[1]):
        # Children of a node, found by (node, count).
        children = starts_at[depth]
        parents = starts_at[depth - 1]
        parent = parents[np.searchsorted(parents, children, "right") - 1]
        width = int(max(entries[:, depth].max(), levels[:, depth].max())) + 3
        names = parent * width + entries[children, depth] + 1
        steps = []
        for move, allowed in ((0, slice(None)), (1, surplus > 0), (-1, deficit > 0)):
            q, at = query[allowed], node[allowed]
            wanted = at * width + levels[q, depth] + move + 1
            spot = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
            hit = names[spot] == wanted
            left = surplus[allowed][hit] - (move > 0), deficit[allowed][hit] - (move < 0)
            steps.append((q[hit], children[spot[hit]], *left))
        query, node, surplus, deficit = (np.concatenate(column) for column in zip(*steps, strict=True))
    leaves = starts_at[-1]
    ends = np.append(leaves[1:], len(entries))
    size = ends[np.searchsorted(leaves, node)] - node
    block = np.cumsum(size) // PAIRS
    for part in np.split(np.arange(len(query)), np.flatnonzero(np.diff(block)) + 1):
        n = size[part]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = np.repeat(query[part], n), at_home[np.repeat(node[part], n) + within]
        once = ~home[a] | (a < b)
        yield np.stack([a[once], b[once]])


def _node_starts(prefixes: np.ndarray) -> np.ndarray:
    """First row of each run of equal rows."""
    return np.flatnonzero(np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1)))


def _one_edit(words: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one inserted, deleted or replaced character parts two words."""
    points, offsets = latin(words)
    length = np.diff(offsets)
    swap = length[a] < length[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    out = np.zeros(len(a), bool)
    extra = length[a] - length[b]
    short = np.flatnonzero((length[a] <= SHORT) & (extra <= 1))
    grid = np.zeros((len(words), SHORT + 1), np.uint8)
    small = np.flatnonzero(length <= SHORT)
    owner = np.repeat(small, length[small])
    within = np.arange(len(owner)) - np.repeat(np.cumsum(length[small]) - length[small], length[small])
    grid[owner, within] = points[offsets[owner] + within]
    x, y = grid[a[short]], grid[b[short]]
    differ = x != y
    replaced = (extra[short] == 0) & (differ.sum(axis=1) == 1)
    # One more character in x: equal up to its place, and shifted by one behind it.
    first = np.argmax(differ, axis=1)
    shifted = x[:, 1:] != y[:, :-1]
    last = np.where(shifted.any(axis=1), SHORT - 1 - np.argmax(shifted[:, ::-1], axis=1), -1)
    out[short] = replaced | ((extra[short] == 1) & (last < first))
    for i in np.flatnonzero((length[a] > SHORT) & (extra <= 1)):
        x = points[offsets[a[i]] : offsets[a[i] + 1]]
        y = points[offsets[b[i]] : offsets[b[i] + 1]]
        at = np.flatnonzero(x[: len(y)] != y)
        at = int(at[0]) if len(at) else len(y)
        out[i] = at < len(x) and np.array_equal(x[at + 1 :], y[at + 1 - int(extra[i]) :])
    return out
