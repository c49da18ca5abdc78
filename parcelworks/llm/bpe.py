"""Byte-pair encoding of many short pieces at once, on ragged numpy arrays.

The merge list and vocabulary come from a public tokenizer's JSON text.  In each
round every piece applies its own lowest-ranked pair wherever it stands, all pieces at
the same time, until no piece has a pair left to merge.  The tokenizer itself merges the
lowest-ranked pair from left to right.  The ids are the same because a merged symbol is
part of later merges only.
"""

from __future__ import annotations

import numpy as np

from parcelworks.llm.textbatch import HashIndex

_NONE = np.int64(1) << 31


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class PairMerges:
    """The merge rules of one vocabulary."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = {a + b: rank for rank, (a, b) in reversed([*enumerate(pairs)])}
        if any(made.get(part, -1) >= rank for rank, pair in enumerate(pairs) for part in pair):
            raise ValueError("a merge uses a symbol that only a later merge makes")
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in characters], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.index = HashIndex(18)
        self.index.add(self._keys(np.array([vocab[a] for a, _ in pairs], np.int64),
                                  np.array([vocab[b] for _, b in pairs], np.int64)),
                       np.arange(len(pairs), dtype=np.int32))

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left << 32) + right).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def _ranks(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each position; none at the end of a piece."""
        after = np.minimum(at + 1, len(ids) - 1)
        rank = self.index.find(self._keys(ids[at], ids[after])).astype(np.int64)
        rank[(rank < 0) | (owner[at] != owner[after]) | (after == at)] = _NONE
        return rank

    def encode(self, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each.

        ``data`` holds the pieces' bytes without gaps, ``length`` their sizes, all over 0.
        """
        if not len(length):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = [self._merge(data[a:b], own) for own, a, b in self._blocks(length)]
        return np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])

    @staticmethod
    def _blocks(length: np.ndarray, pieces: int = 16_384):
        """Blocks of pieces whose arrays stay in the processor's cache."""
        ends = np.concatenate(([0], np.cumsum(length)))
        for k in range(0, len(length), pieces):
            own = length[k:k + pieces]
            yield own, ends[k], ends[k + len(own)]

    def _merge(self, data: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(length)
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(length)), length)
        rank = self._ranks(ids, owner, np.arange(len(ids)))
        finished = []
        while len(ids):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            size, lowest = np.diff(starts, append=len(ids)), np.minimum.reduceat(rank, starts)
            merges = lowest < _NONE
            if not merges.all():
                live = np.repeat(merges, size)
                finished.append((owner[~live], ids[~live]))
                ids, owner, rank, size, lowest = ids[live], owner[live], rank[live], size[merges], lowest[merges]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, size))
            begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            if len(begins) < len(at):  # of overlapping pairs, as in a run of one symbol, every other one merges
                at = at[(at - np.repeat(at[begins], np.diff(begins, append=len(at)))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            at = at - np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = self._ranks(ids, owner, changed)
        owner = np.concatenate([x for x, _ in finished])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([x for _, x in finished])[order], np.bincount(owner, minlength=len(length))
