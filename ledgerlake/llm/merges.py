"""Merge rules of a byte-pair vocabulary, applied to many words at once."""

from __future__ import annotations

import numpy as np

NEVER = np.int64(1 << 40)


class MergeRules:
    """Merges by rank, on arrays of token ids."""

    def __init__(self, vocab: dict[str, int], merges: list, size: int):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        a = np.array([vocab[x] for x, _ in pairs], np.int64)
        b = np.array([vocab[y] for _, y in pairs], np.int64)
        made = np.array([vocab[x + y] for x, y in pairs], np.int64)
        self.size = size
        self.made_at = np.full(size, -1, np.int64)  # rank of the first merge that makes a token
        self.left, self.right = np.arange(size), np.arange(size)
        for parts, source in ((self.made_at, np.arange(len(made))), (self.left, a), (self.right, b)):
            parts[made[::-1]] = source[::-1]
        keys = a * size + b
        order = np.argsort(keys)
        self._keys, self._ranks, self._made = keys[order], order, made

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or a number beyond all ranks."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the border between neighbours a and b holds (``until`` a rank).

        Walks back in time through the tokens that stood on either side of the
        border.  A merge across it wins if it ranks before the merges that ended
        the two; of equal merges the left one comes first."""
        good = np.ones(len(a), bool)
        left, right = a.copy(), b.copy()
        end_left = np.full(len(a), NEVER) if until is None else until.copy()
        end_right = end_left.copy() if until is None else until - 1
        live = np.arange(len(a))
        while len(live):
            x, y = left[live], right[live]
            rank = self.rank(x, y)
            lost = (rank < end_left[live]) & (rank <= end_right[live])
            good[live[lost]] = False
            live, x, y = live[~lost], x[~lost], y[~lost]
            made_x, made_y = self.made_at[x], self.made_at[y]
            more = (made_x >= 0) | (made_y >= 0)
            live, x, y, made_x, made_y = live[more], x[more], y[more], made_x[more], made_y[more]
            step = made_x > made_y  # the younger of the two is taken apart
            end_left[live[step]], left[live[step]] = made_x[step], self.right[x[step]]
            end_right[live[~step]], right[live[~step]] = made_y[~step], self.left[y[~step]]
        return good

    def merge(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words, given end to end, until none has a pair left to merge.

        Each round applies the lowest-ranked merge of every word wherever it
        occurs there, from the left.  Returns the tokens word by word, and how
        many each word has."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_tokens, done_words = [], []
        rank = np.append(self.rank(tokens[:-1], tokens[1:]), NEVER) if len(tokens) else np.zeros(0, np.int64)
        rank[np.flatnonzero(word[1:] != word[:-1])] = NEVER
        while len(tokens):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            counts = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), counts)
            over = lowest == NEVER
            if over.any():
                done_tokens.append(tokens[over])
                done_words.append(word[over])
                tokens, word, rank, lowest = tokens[~over], word[~over], rank[~over], lowest[~over]
                if not len(tokens):
                    break
            at = np.flatnonzero(rank == lowest)
            # In a row of overlapping pairs (aaa), every other one merges.
            begins = np.append(True, np.diff(at) != 1)
            run = np.flatnonzero(begins)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            tokens[at] = self._made[rank[at]]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            tokens, word, rank = tokens[keep], word[keep], rank[keep]
            for i in (at, at[at > 0] - 1):
                inner = i[(i + 1 < len(tokens))]
                same = word[inner] == word[inner + 1]
                rank[i] = NEVER
                rank[inner[same]] = self.rank(tokens[inner[same]], tokens[inner[same] + 1])
        tokens = np.concatenate([*done_tokens, np.zeros(0, np.int64)])
        word = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        return tokens[order], np.bincount(word, minlength=len(lengths))
