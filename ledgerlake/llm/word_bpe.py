"""Lower-case BPE with word ends: ids of whole texts, word by word."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from ledgerlake.llm.byte_bpe import WHITE_SPACE, byte_characters
from ledgerlake.llm.merges import MergeRules

# Words whose ids a worker keeps, at most.
STORED_WORDS = 600_000
# A line end, which no word holds, parts words that are split together.
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|\n")


def _unassigned(words: list[str]) -> set[str]:
    """Characters in the words that Python's Unicode tables do not know.  Libraries
    of other Unicode versions may take them for letters or symbols."""
    return {c for c in set("".join(words)) if unicodedata.category(c) == "Cn"}


class WordBpe:
    """A vocabulary whose words end in a suffix, and the words encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.rules = MergeRules(vocab, spec["model"]["merges"], size)
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for char, byte in byte_characters().items():
            self.inner[byte], self.last[byte] = vocab[char], vocab[char + suffix]
        self.library = Tokenizer.from_file(path)
        # Ids of words, those of late and those before; each part holds half of the words.
        self.store: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode words, which hold no space or line end, and keep their ids."""
        unknown = _unassigned(words)
        odd = {w for w in words if "<|" in w or (unknown and not unknown.isdisjoint(w))}
        plain = [w for w in words if w not in odd]
        self.store.update(zip(plain, self._plain_words(plain), strict=True))
        self.store.update((w, self._odd_word(w, not unknown.isdisjoint(w))) for w in odd)

    def _odd_word(self, word: str, unknown: bool) -> bytes:
        """Ids of a word with special tokens or characters of unknown kind."""
        if unknown:
            return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        parts = self.split_special.split(word)
        return b"".join(
            np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._plain_words([p])[0]
            for p in parts
        )

    def _plain_words(self, words: list[str]) -> list[bytes]:
        """Ids of words without special tokens, normalised, split and merged together."""
        # Each capital sigma is lowered alone, whatever stands around it.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        # Pieces hold no space, so one marks where each ends.
        data = np.frombuffer("".join(f"{p} " for p in _PIECES.findall(plain)).encode(), np.uint8)
        stops = np.flatnonzero(data == 32)
        starts = np.append(0, stops + 1)[: len(stops)]
        parting = data[starts] == 10
        word = np.cumsum(parting)[~parting]
        data = data[(data != 32) & (data != 10)]
        lengths = (stops - starts)[~parting]
        tokens, ends = self.inner[data], np.cumsum(lengths) - 1
        tokens[ends] = self.last[data[ends]]
        merged, counts = self.rules.merge(tokens, lengths)
        ids = merged.astype("<u4").tobytes()
        cuts = np.cumsum(np.bincount(word, weights=4 * counts, minlength=len(words)).astype(np.int64)).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        every = {w for ws in words for w in ws}
        new = every - self.store.keys()
        if len(self.store) + len(new) > STORED_WORDS // 2:
            self.store, self.older, new = {}, self.store, every
        known = new & self.older.keys()
        self.store.update((w, self.older[w]) for w in known)
        if new := new - known:
            self.learn(list(new))
        return [b"".join(map(self.store.__getitem__, ws)) for ws in words]


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary of a tokenizer file, read once in each worker."""
    return WordBpe(path)
