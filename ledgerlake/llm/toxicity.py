"""Toxicity as ordered severity grades.

A cumulative-link (proportional odds) regression predicts a grade from the
words of a text: one weight per word shared by all thresholds, and one ordered
threshold between neighbouring grades.  The expected grade is the severity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

#: Labelled documents that a model is fitted on, at most.
FIT_ROWS = 20_000
#: Labelled documents that a word must occur in to be weighed.
FIT_WORD_ROWS = 3
#: Least likelihood ratio (G) of a word against chance; some 1 in 100,000 chance words pass.
FIT_WORD_G = 20.0
GRADES = 4
#: Parts of the labelled documents; each is graded by a model of the others.
FOLDS = 4
#: Chances of being toxic from which a toxic text has grade 2, and grade 3.
SURE = (0.9, 0.99)
REJECT_FROM = 0.5
_SPLIT = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class SeverityModel:
    """P(grade <= k) = sigmoid(thresholds[k] - sum of the weights of a text's words)."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of P(grade > k)."""
        cut = np.asarray(self.thresholds)
        return _sigmoid(np.asarray(score)[:, None] - cut).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def distinct_words(text: str | None) -> set[str]:
    """Lower-case runs of letters and digits; null has none."""
    return set(_SPLIT.split(text.lower())) - {""} if text else set()


def fit_ordinal(
    rows: list[np.ndarray], grades: np.ndarray, words: int, steps: int = 400, ridge: float = 0.02
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by maximum likelihood (Adam on all rows).

    ``rows`` has the word numbers of each text.  Thresholds are a first one and
    positive gaps, so that they stay in order.  Rows are weighted so that texts
    of grade 0 and the others count alike."""
    top = int(grades.max())
    flat = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    share = np.where(grades > 0, 0.5 / max(1, (grades > 0).sum()), 0.5 / max(1, (grades == 0).sum()))
    params = np.concatenate([np.zeros(words), [1.0], np.zeros(top - 1)])
    m, v = np.zeros_like(params), np.zeros_like(params)
    index = np.arange(len(rows))
    for step in range(1, steps + 1):
        w, gaps = params[:words], np.exp(params[words + 1 :])
        cuts = params[words] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(owner, w[flat], len(rows))
        below = np.concatenate(
            [np.zeros((len(rows), 1)), _sigmoid(cuts - score[:, None]), np.ones((len(rows), 1))], axis=1
        )
        high, low = below[index, grades + 1], below[index, grades]
        chance = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / chance * share, low * (1 - low) / chance * share
        by_cut = np.bincount(np.minimum(grades, top - 1), np.where(grades < top, slope_high, 0), top)
        by_cut -= np.bincount(np.maximum(grades - 1, 0), np.where(grades > 0, slope_low, 0), top)
        grad = np.concatenate(
            [
                np.bincount(flat, (slope_high - slope_low)[owner], words) + ridge / words * w,
                [-by_cut.sum()],
                -np.cumsum(by_cut[::-1])[::-1][1:] * gaps,
            ]
        )
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        params = params - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    gaps = np.exp(params[words + 1 :])
    return params[:words], params[words] + np.concatenate([[0.0], np.cumsum(gaps)])


def held_out_grades(rows: list[np.ndarray], toxic: np.ndarray, words: int, folds: int = FOLDS) -> np.ndarray:
    """Grade 0 for clean texts, and 1 to 3 for toxic ones, by how sure of it a model is
    that was fitted on the labels of other texts (see ``SURE``).

    Where the other texts are all toxic or all clean, toxic texts get grade 1."""
    scores = np.zeros(len(rows))
    fold = np.arange(len(rows)) % folds
    for k in range(folds):
        others, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(np.unique(toxic[others])) == 2:
            weights, cuts = fit_ordinal([rows[i] for i in others], toxic[others], words)
            scores[own] = [weights[rows[i]].sum() - cuts[0] for i in own]
    return np.where(toxic == 1, 1 + np.searchsorted(SURE, _sigmoid(scores), "right"), 0)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    fit_rows: int = FIT_ROWS,
) -> SeverityModel:
    """Fit a model on at most ``fit_rows`` labelled documents (those whose hashed
    identifiers are smallest; rows with a null label are left out).

    Labels say only whether a text is toxic, so the grades to learn come from
    :func:`held_out_grades`.  Every word that tells toxic texts from clean ones by more
    than chance is weighed.  Without toxic or without clean rows the model gives every
    text severity 0.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(fit_rows)
    )
    sample = stored(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")  # fit_rows rows at most
        .mapInPandas(_sample_words, "_id string, _toxic int, _words array<string>")
    )
    rows = {r["_toxic"]: r["count"] for r in sample.groupBy("_toxic").count().collect()}
    toxic, clean = rows.get(1, 0), rows.get(0, 0)
    if not toxic or not clean:
        return SeverityModel({}, tuple(50.0 + k for k in range(GRADES - 1)))
    share = toxic / (toxic + clean)
    n, hits = F.col("n"), F.col("hits")
    typical = (
        sample.select("_toxic", F.explode("_words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("_toxic").alias("hits"))
        .where(n >= FIT_WORD_ROWS)
        .withColumn("g", 2 * (_evidence(hits, n * share) + _evidence(n - hits, n * (1 - share))))
        .where(F.col("g") >= FIT_WORD_G)
        .select("word")
        .orderBy("word")
        .toPandas()
    )
    words = {w: i for i, w in enumerate(typical["word"])}
    kept = sample.select(
        "_id", "_toxic", F.array_intersect("_words", F.lit(list(words))).alias("_words")
    ).toPandas()
    kept = kept.sort_values("_id")
    features = [np.array([words[w] for w in ws], np.int64) for ws in kept["_words"]]
    grades = held_out_grades(features, kept["_toxic"].to_numpy(), len(words))
    weights, cuts = fit_ordinal(features, grades, len(words))
    return SeverityModel(
        {w: float(weights[i]) for w, i in words.items() if abs(weights[i]) > 1e-4},
        tuple(float(c) for c in cuts),
    )


def _evidence(seen: Column, due: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)


def _sample_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        words = [sorted(distinct_words(t)) for t in frame["_text"]]
        yield pd.DataFrame({"_id": frame["_id"].astype(str), "_toxic": frame["_toxic"], "_words": words})


def grade_documents(
    docs: DataFrame, model: SeverityModel, text_col: str = "text", reject_from: float = REJECT_FROM
) -> DataFrame:
    """The documents with ``severity`` (expected grade, 0 to 3) and ``toxic``
    (severity of ``reject_from`` or more).

    Null and empty texts have no words: the model's severity of those is near
    0.  Repeated rows are graded alike.  Columns of the same names are replaced.
    """
    weights = model.weights

    @F.pandas_udf("double")
    def severity(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        scores = [sum(weights[w] for w in sorted(distinct_words(t) & known)) for t in texts]
        return pd.Series(model.severity(np.array(scores, float)), index=texts.index)

    return docs.withColumn("severity", severity(F.col(text_col))).withColumn(
        "toxic", F.col("severity") >= reject_from
    )


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document, by a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return grade_documents(docs, fit_severity(docs, labels)).select("doc_id", "severity", "toxic")
