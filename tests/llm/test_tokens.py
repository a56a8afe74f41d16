"""Encoders against the tokenizers library, and packing."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tests.llm.rows import SCHEMA, corpus
from tokenizers import Tokenizer

from ledgerlake.llm import byte_bpe, packing, word_bpe

PATHS = {m: os.path.join(os.environ["TOKENIZER_DIR"], m.TOKENIZER_FILE) for m in (byte_bpe, packing)}
ODD = ["", "a<|endoftext|> b", "it's  we'LL\n\n x ", "ab" * 3000, "\x1c\x85　x\0y", "ΑΣ ΑΣ.", "é ́e", "՘a"]


def odd_texts() -> list[str]:
    rng = random.Random(2)
    letters = " \n\t  aabcdeethT'sS,.!1290éΣ中\x85\x1c\xa0́"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]


@pytest.mark.parametrize(
    "encoder, path", [(byte_bpe.load, PATHS[byte_bpe]), (word_bpe.load, PATHS[packing])], ids=["bytes", "words"]
)
def test_ids_equal_the_library(encoder, path):
    texts = odd_texts()
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(path).encode(texts)] == want


@pytest.mark.parametrize("module, path", [(byte_bpe, PATHS[byte_bpe]), (word_bpe, PATHS[packing])], ids=["bytes", "words"])
def test_one_text_may_have_more_words_than_the_store(monkeypatch, module, path):
    monkeypatch.setattr(module, "STORED_WORDS", 10)
    encoder = (module.ByteBpe if module is byte_bpe else module.WordBpe)(path)
    numbers = [f"n{i}" for i in range(40)]
    library = Tokenizer.from_file(path)
    for text in (" ".join(numbers[:8]), " ".join(numbers), "n3 n4"):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want


def test_documents_survive_a_round_trip(spark):
    texts, docs = corpus(spark)
    got = {r["doc_id"]: r["decoded"] for r in byte_bpe.encode_documents(docs, PATHS[byte_bpe]).collect()}
    assert got == {i: t or "" for i, t in enumerate(texts)}


def test_packing_places_every_token_once(spark):
    texts, docs = corpus(spark)
    rows = packing.pack(packing.token_pieces(docs.repartition(12), PATHS[packing])).collect()
    library = Tokenizer.from_file(PATHS[packing])
    for i, text in enumerate(texts):
        own = sorted((r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        assert sum(n for _, n in own) == len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert [s for s, _ in own] == [4096 * k for k in range(len(own))]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 4096
    assert len(ends) <= sum(r["length"] for r in rows) // 4096 + 2


def test_best_fit_takes_the_tightest_bin():
    assert packing.best_fit(np.array([6, 7, 3, 4]), 10) == [[1, 2], [0, 3]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert byte_bpe.encode_documents(none, PATHS[byte_bpe]).count() == 0
    assert packing.pack(packing.token_pieces(none, PATHS[packing])).count() == 0
