"""Quality rules by labelling lines.

A linear-chain conditional random field marks each line of a text as content or
boilerplate.  Viterbi decoding finds the best labels of all lines together, and
the share of words on content lines decides whether the text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import blocks, mix, span_hashes, utf8, window_hashes, word_spans

#: Labelled documents, and lines of each, that a model is fitted on at most.
#: Longer documents are left out of the fit; all are labelled.
FIT_ROWS = 6_000
FIT_LINES = 60
KEEP_SHARE = 0.5
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_FEATURES = 12
_COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


@dataclass(frozen=True)
class LineModel:
    """Scores of content against boilerplate: ``emission`` per line feature, and
    ``transition[a][b]`` from label a to b (0 boilerplate, 1 content)."""

    emission: tuple[float, ...]
    transition: tuple[tuple[float, float], tuple[float, float]]


@dataclass
class Lines:
    """Counts of each text in a block, and the features of its lines with words."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    first: np.ndarray  # each text's first line, and one more at the end
    words: np.ndarray  # of each line
    features: np.ndarray


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs elsewhere too, and whether it did before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, before


def read_lines(column: pa.Array) -> Lines:
    """Count and describe the lines of texts; null is a text without lines."""
    data, offsets = utf8(column)
    texts = len(offsets) - 1
    starts, ends, first_word = word_spans(data, offsets)
    n_words = np.diff(first_word)
    owner = np.repeat(np.arange(texts), n_words)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Number of flagged bytes up to each place."""
        return np.concatenate([[0], np.cumsum(flags)])[at]

    def between(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[b] - sums[a]

    chars = (data & 0xC0) != 0x80
    word_chars = np.bincount(owner, between(chars, starts, ends), texts).astype(np.int64)
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    n_symbols = np.diff(total(symbol, offsets))

    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, WINDOW)
    inside = owner[: len(windows)] == owner[WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    repeated, _ = _again(windows[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1)))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0
    n_repeat_words = np.bincount(owner[covered], minlength=texts)

    # Lines end at each line feed and at each text's end.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    text_of = np.searchsorted(offsets, line_starts, "right") - 1
    next_feed = np.append(feeds, len(data))[np.searchsorted(feeds, line_starts)]
    line_ends = np.minimum(next_feed, offsets[text_of + 1])
    in_line = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    full = in_line > 0
    line_starts, line_ends, text_of, in_line = line_starts[full], line_ends[full], text_of[full], in_line[full]
    key = span_hashes(data, line_starts, line_ends) ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    _, seen = _again(key)
    n_dup_lines = np.bincount(text_of[seen], minlength=texts)

    def share(flags: np.ndarray) -> np.ndarray:
        return between(flags, line_starts, line_ends)

    upper, lower = share((data >= 65) & (data <= 90)), share((data >= 97) & (data <= 122))
    last = data[ends[np.searchsorted(starts, line_ends) - 1] - 1] if len(starts) else np.zeros(0, np.uint8)
    size = share(chars)
    features = np.stack(
        [
            np.ones(len(in_line)),
            upper > lower,
            share(symbol) > 0.2 * in_line,
            share(data == 124) > 0.3 * in_line,
            share(data == 33) > 0.3 * in_line,
            share((data >= 48) & (data <= 57)) > 0.3 * size,
            in_line <= 3,
            (in_line > 3) & (in_line <= 10),
            np.isin(last, np.frombuffer(b".!?", np.uint8)),
            seen,
            size > 14 * in_line,
            share(data >= 128) > 0.5 * size,
        ],
        axis=1,
    ).astype(np.float32)
    first = np.searchsorted(text_of, np.arange(texts + 1))
    return Lines(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, first, in_line, features)


def viterbi(scores: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The best label of every line, all texts at once, line by line.

    ``scores`` are those of content; boilerplate scores 0.  Ties go to content."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    back = np.zeros((len(scores), 2), np.int8)
    best = np.zeros((len(order), 2))
    longest = int(counts[0]) if len(counts) else 0
    live_at = np.searchsorted(-counts, -np.arange(longest), "left")
    for t in range(longest):
        live = live_at[t]
        at = begins[:live] + t
        if t:
            ways = best[:live, :, None] + transition  # text, from, to
            came = (ways[:, 1] >= ways[:, 0]).astype(np.int8)
            back[at] = came
            best[:live] = np.maximum(ways[:, 0], ways[:, 1])
        best[:live, 1] += scores[at]
    labels = np.zeros(len(scores), np.int8)
    now = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for t in range(longest - 1, -1, -1):
        live = live_at[t]
        at = begins[:live] + t
        labels[at] = now[:live]
        now[:live] = back[at, now[:live]]
    return labels


def fit_field(
    features: list[np.ndarray], labels: list[int], steps: int = 150, ridge: float = 1e-3
) -> LineModel:
    """Maximum likelihood of the label sequences, by the forward-backward
    algorithm over all texts at once.  ``labels`` has one label per text, which
    all of its lines carry.  Both labels weigh alike."""
    order = np.argsort([-len(f) for f in features], kind="stable")
    sizes = np.array([len(features[i]) for i in order])
    y = np.array([labels[i] for i in order])
    n, longest = len(order), int(sizes[0])
    x = np.zeros((longest, n, _FEATURES))
    for column, i in enumerate(order):
        x[: len(features[i]), column] = features[i]
    live = [int((sizes > t).sum()) for t in range(longest)]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    params = np.zeros(_FEATURES + 4)
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, trans = params[:_FEATURES], params[_FEATURES:].reshape(2, 2)
        score = np.stack([np.zeros((longest, n)), x @ w], axis=2)
        forward = np.zeros((longest, n, 2))
        backward = np.zeros((longest, n, 2))
        forward[0] = score[0]
        for t in range(1, longest):
            k = live[t]
            forward[t, :k] = score[t, :k] + np.logaddexp.reduce(forward[t - 1, :k, :, None] + trans, axis=1)
        for t in range(longest - 2, -1, -1):
            k = live[t + 1]
            after = (score[t + 1, :k] + backward[t + 1, :k])[:, None, :]
            backward[t, :k] = np.logaddexp.reduce(trans + after, axis=2)
        norm = np.logaddexp(*(forward[sizes - 1, np.arange(n)].T))
        grad = np.zeros_like(params)
        for t in range(longest):
            k = live[t]
            content = np.exp(forward[t, :k, 1] + backward[t, :k, 1] - norm[:k])
            grad[:_FEATURES] += ((content - y[:k]) * weight[:k]) @ x[t, :k]
            if t:
                ahead = (score[t, :k] + backward[t, :k])[:, None, :]
                pair = np.exp(forward[t - 1, :k, :, None] + trans + ahead - norm[:k, None, None])
                pair[np.arange(k), y[:k], y[:k]] -= 1
                grad[_FEATURES:] += (pair * weight[:k, None, None]).sum(axis=0).ravel()
        grad += ridge * params
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        params = params - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    a, b, c, d = params[_FEATURES:].tolist()
    return LineModel(tuple(params[:_FEATURES].tolist()), ((a, b), (c, d)))


def fit_lines(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> LineModel:
    """Fit a model on at most ``fit_rows`` documents of ``labels`` (``doc_id``,
    ``quality`` 1 or 0; null labels are left out).  The lines of good documents
    serve as content, those of bad ones as boilerplate.  Without documents of
    both kinds, every line counts as content."""
    chosen = (
        labels.where(F.col("quality").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                lines = read_lines(block.column("text"))
                parts = [lines.features[a:b] for a, b in zip(lines.first, lines.first[1:])]
                rows = [p.astype(np.uint8).tobytes() if len(p) <= FIT_LINES else b"" for p in parts]
                yield pa.record_batch(
                    [block.column("doc_id"), block.column("quality"), pa.array(rows, pa.binary())],
                    ["doc_id", "quality", "features"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # fit_rows rows at most
        .select("doc_id", "quality", "text")
        .mapInArrow(describe, f"doc_id {kind}, quality int, features binary")
        .where(F.octet_length("features") > 0)
        .toPandas()
        .sort_values("doc_id")
    )
    if rows["quality"].nunique() < 2:
        return LineModel((1.0, *[0.0] * (_FEATURES - 1)), ((0.0, 0.0), (0.0, 0.0)))
    features = [np.frombuffer(f, np.uint8).reshape(-1, _FEATURES) for f in rows["features"]]
    return fit_field(features, rows["quality"].tolist())


def judge_documents(docs: DataFrame, model: LineModel, keep_share: float = KEEP_SHARE) -> DataFrame:
    """Counts, ``content_share`` (of the words, on content lines) and ``kept``
    for each document.

    ``base_failed`` marks texts with fewer than 10 words or more than 20 per
    cent of their words in repeated five-word windows; those are not kept.
    Null and empty texts have no words and fail.  Other columns are not read.
    """
    emission, transition = np.array(model.emission), np.array(model.transition)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                x = read_lines(block.column("text"))
                labels = viterbi(x.features @ emission, x.first, transition)
                sums = np.concatenate([[0], np.cumsum(x.words * labels)])
                share = (sums[x.first[1:]] - sums[x.first[:-1]]) / np.maximum(x.n_words, 1)
                failed = (x.n_words < LEAST_WORDS) | (100 * x.n_repeat_words > MOST_REPEATED * x.n_words)
                counts = [x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words]
                yield pa.record_batch(
                    [
                        block.column("doc_id"),
                        *[pa.array(c.astype(np.int64)) for c in counts],
                        pa.array(failed),
                        pa.array(~failed & (share >= keep_share)),
                        pa.array(share),
                    ],
                    [c.split()[0] for c in _COLUMNS.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(judge, _COLUMNS)


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by the labels of its lines."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(docs, fit_lines(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
