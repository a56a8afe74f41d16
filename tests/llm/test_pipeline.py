"""The stages of the corpus pipeline on small tables with odd rows and clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from tests.llm.rows import sentence

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "severity string, toxic string, id string, doc long, a string"
)


def _row(i, text):
    return (i, text, None, "s", len(text or ""), "mild", "unknown", "x", -i, None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: clean ones, some with a made-up rude word, copies and odd texts."""
    rng = random.Random(2)
    clean = [sentence(rng, 90) for _ in range(120)]
    rude = [sentence(rng, 90) + " zzrude zzworse" for _ in range(60)]
    near = clean[5].split()
    near[50] = "other"
    passage = " ".join(clean[7].split()[10:75])
    texts = [*clean, *rude, clean[3], " ".join(near), f"{sentence(rng, 60)} {passage}", None, "", " ", "one two"]
    rows = [_row(i, t) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_stages_take_effect_and_keep_all_columns(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        assert {(r["severity"], r["toxic"], r["id"]) for r in docs.collect()} == {("mild", "unknown", "x")}
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    toxic, exact, near, cut = kept
    assert set(toxic) == set(range(len(texts))) - set(range(120, 180))
    assert 180 not in exact and set(exact) >= set(range(120)) | {181, 182}
    assert 181 not in near and set(near) >= set(range(120)) | {182}
    assert set(cut) == set(near)
    assert len(cut[182].split()) == 60 and all(cut[i] == texts[i] for i in range(120))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(cut)


def test_an_empty_corpus(spark, tables, tmp_path):
    folder, _ = tables
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
