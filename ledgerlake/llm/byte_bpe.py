"""Byte-level BPE that speculates and verifies.

Each new word is first cut greedily into its longest tokens.  A cut is the true
encoding exactly when every adjacent pair of tokens is compatible, that is, when
no merge across their border would have come before the merges that made them.
All pairs are tested at once on arrays; only words that fail are merged pair by
pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.merges import MergeRules
from ledgerlake.llm.texts import blocks

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words whose tokens a worker keeps; beyond it, the store is emptied before the next texts.
STORED_WORDS = 250_000
#: White space as the split pattern knows it; Python's own also has 0x1C to 0x1F.
_RARE_SPACE = r"\t\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = r" \n" + _RARE_SPACE
_RARE = re.compile(rf"[{_RARE_SPACE}\0]")
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)


def byte_characters() -> dict[str, int]:
    """The character that vocabulary files write for each byte: itself where it
    is printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A vocabulary with its merges, and the words encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        plain = byte_characters()
        vocab = spec["model"]["vocab"]
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(plain[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.split_special = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        )
        self.rules = MergeRules(vocab, spec["model"]["merges"], size)
        made_at, left, right = self.rules.made_at, self.rules.left, self.rules.right
        ids = np.flatnonzero(made_at >= 0)
        bad = set(ids[~self.rules.compatible(left[ids], right[ids], made_at[ids])].tolist())
        for i in ids[np.argsort(made_at[ids])].tolist():
            if int(left[i]) in bad or int(right[i]) in bad:
                bad.add(i)
        self.longest_first = {
            b: i for i, b in enumerate(self.bytes_of) if b and i not in bad and i not in self.special.values()
        }
        self.reach: dict[bytes, int] = {}  # length of the longest token that begins with three bytes
        for b in self.longest_first:
            self.reach[b[:3]] = max(len(b), self.reach.get(b[:3], 0))
        self.byte_ids = np.array([self.longest_first[bytes([b])] for b in range(256)], np.int64)
        self.store: dict[str, bytes] = {}

    def speculate(self, word: bytes) -> list[int]:
        """Longest token first, from the left."""
        if word in self.longest_first:
            return [self.longest_first[word]]
        known, reach, at, end, out = self.longest_first, self.reach, 0, len(word), []
        while at < end:
            stop = at + reach.get(word[at : at + 3], 2)
            while (token := known.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def learn(self, words: Iterable[str]) -> None:
        """Encode words (runs of whole pieces) and keep their ids as bytes."""
        words = list(words)
        found = [_PIECES.findall(w) for w in words]
        number: dict[str, int] = {}
        which = [[number.setdefault(p, len(number)) for p in ps] for ps in found]
        pieces = [p.encode() for p in number]
        cuts = [self.speculate(p) for p in pieces]
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        tokens = np.fromiter(chain.from_iterable(cuts), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(cuts)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        good = self.rules.compatible(tokens[inner], tokens[inner + 1])
        ids = each_word(tokens, lengths)
        failed = np.unique(owner[inner[~good]]).tolist()
        single = np.frombuffer(b"".join(pieces[i] for i in failed), np.uint8)
        merged, counts = self.rules.merge(
            self.byte_ids[single], np.array([len(pieces[i]) for i in failed], np.int64)
        )
        for i, exact in zip(failed, each_word(merged, counts), strict=True):
            ids[i] = exact
        for word, ps in zip(words, which, strict=True):
            self.store[word] = b"".join([ids[i] for i in ps])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [
            [
                part if part in self.special else _words(part)
                for part in (self.split_special.split(t) if self.split_special else [t])
            ]
            for t in texts
        ]
        words = {w for ps in parts for p in ps if not isinstance(p, str) for w in p}
        new = words - self.store.keys()
        if len(self.store) + len(new) > STORED_WORDS:
            self.store, new = {}, words
        self.learn(new)
        ids = self.store.__getitem__
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        return [b"".join(special[p] if isinstance(p, str) else b"".join(map(ids, p)) for p in ps) for ps in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; special tokens are written out."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def each_word(tokens: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The tokens of each word as little-endian unsigned 32-bit integers."""
    data, ends = tokens.astype("<u4").tobytes(), [0, *(4 * np.cumsum(lengths)).tolist()]
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _words(text: str) -> list[str]:
    """The text cut into words that begin with their space, and line ends.

    That is right where every white space is a single space or line end between
    other characters; any other text is cut into its pieces."""
    if not text:
        return []
    doubled = any(x in text for x in ("  ", "\n\n", " \n", "\n "))
    if doubled or text[0] in " \n" or text[-1] in " \n" or _RARE.search(text):
        return _PIECES.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary of a tokenizer file, read once in each worker."""
    return ByteBpe(path)


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``ids`` (binary: little-endian unsigned 32-bit integers) and
    ``decoded``, the text that they give back.

    ``tokenizer`` is the path of a byte-level BPE file that all workers can
    read.  Null texts count as empty and have no ids; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, decoded in _coded(batches, tokenizer):
            yield pa.record_batch([ids, pa.array(tokens, pa.binary()), pa.array(decoded)], [id_col, "ids", "decoded"])

    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, ids binary, decoded string")


def _coded(
    batches: Iterator[pa.RecordBatch], tokenizer: str
) -> Iterator[tuple[pa.Array, list[bytes], list[str]]]:
    for batch in batches:
        for block in blocks(batch, "text"):
            bpe = load(tokenizer)
            tokens = bpe.encode(block.column("text").to_pylist())
            yield block.column(0), tokens, [bpe.decode(np.frombuffer(t, "<u4")) for t in tokens]


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, per document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, decoded in _coded(batches, tokenizer):
            yield pa.record_batch(
                [
                    ids,
                    pa.array([len(t) // 4 for t in tokens], pa.int64()),
                    pa.array([sha256(t).hexdigest() for t in tokens]),
                    pa.array([sha256(d.encode()).hexdigest() for d in decoded]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
