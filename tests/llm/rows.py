"""Small invented corpora: random words, copies, shared passages and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, body string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def corpus(spark, seed: int = 3):
    """Texts and a DataFrame of them, whose other columns clash with names that
    operators use inside."""
    rng = random.Random(seed)
    base = [sentence(rng, 120) for _ in range(12)]
    passage = sentence(rng, 70)
    changed = base[0].split()
    changed[40] = "other"
    texts = [
        *base,
        base[3],
        base[3],
        " ".join(changed),
        base[4] + " " + passage,
        passage + "\n" + base[5][:300] + "\n\n" + base[5][:300],
        "é" * 70 + passage,
        None,
        None,
        "",
        " \n\t ",
        "one two",
        "one two",
        "x" * 5000,
        sentence(rng, 6000),
    ]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[i], None, "s", None, "a", "b", "c") for i in order]
    return texts, spark.createDataFrame(rows, SCHEMA)
