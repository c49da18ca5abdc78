"""Token counts and ids of whole texts, as a public tokenizer's own library gives them.

The tokenizer's JSON text travels with the job, so executors need no file of it.
Only a vocabulary's distinct words are encoded; texts are then summed or gathered
from them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from parcelworks.llm.bpe import PairMerges, byte_characters
from parcelworks.llm.textbatch import WordTable, ragged_positions, run_sums, split_words, text_slices

TOKEN_LIMIT = 1024

#: What each byte is to the splitters below.  Latin letters are a lead byte C3 with one of 80 to BF.
WHITE, LETTER, DIGIT, OTHER, RARE = range(5)
_KIND = np.full(256, RARE, np.uint8)
_KIND[33:127] = OTHER
_KIND[[9, 10, 11, 12, 13, 32]] = WHITE
_KIND[48:58] = DIGIT
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3]] = LETTER
#: Contractions, special tokens and the signs of multiplication and division need the library's splitter.
_KIND[[ord("'"), ord("<"), 0x97, 0xB7]] = RARE
#: Lower-cases ASCII letters and, after a lead byte C3, Latin letters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[[*range(65, 91), *range(0x80, 0x9F)]] += 32


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class PieceTable(WordTable):
    """Ids of each distinct word.

    The tokenizer first splits a word into pieces where its letters, digits and other
    signs meet.  Words of ASCII and Latin letters are split here, all at once; for the
    rest the tokenizer's own normaliser and splitter are called.  Either way the pieces
    are then merged together.
    """

    #: Whether words come with the white space before them, as the tokenizer keeps it.
    spaced: bool

    def __init__(self, text: str):
        super().__init__()
        spec, library = json.loads(text), Tokenizer.from_str(text)
        self.merges = PairMerges(spec["model"])
        self.vocabulary = library.get_vocab_size()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "((?!))")
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        length = end - start
        text = data[ragged_positions(start, length)]
        rare = run_sums(_KIND[text] == RARE, np.concatenate(([0], np.cumsum(length)))) > 0
        plain, own = text[~np.repeat(rare, length)], length[~rare]
        pieces, per_word = self._plain_pieces(plain, own)
        ids, sizes = self.merges.encode(plain if self.spaced else _LOWER[plain], pieces)
        counts = np.zeros(len(start), np.int64)
        counts[~rare] = run_sums(sizes, np.concatenate(([0], np.cumsum(per_word))))
        at = np.zeros(len(start), np.int64)
        at[~rare] = np.cumsum(counts[~rare]) - counts[~rare]
        if rare.any():
            more, counts[rare] = self._rare_ids([data[a:b].tobytes() for a, b in zip(start[rare], end[rare])])
            at[rare] = len(ids) + np.cumsum(counts[rare]) - counts[rare]
            ids = np.concatenate((ids, more))
        self.keep(ids, at, counts)

    def _plain_pieces(self, text: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the pieces of the words in ``text``, and the number of pieces of each word."""
        kind, first = _KIND[text], np.cumsum(length) - length
        begins = np.zeros(len(text), bool)
        begins[1:] = kind[1:] != kind[:-1]
        if self.spaced:  # one space joins what follows; white space before it is a piece
            begins[1:] &= text[:-1] != 32
            follows = np.append(kind[1:], WHITE)
            follows[first - 1] = WHITE
            begins[1:] |= (kind[1:] == WHITE) & (kind[:-1] == WHITE) & (follows[1:] != WHITE)
        else:
            begins |= kind == DIGIT
        begins[first] = True
        at = np.flatnonzero(begins)
        return np.diff(at, append=len(text)), np.diff(np.searchsorted(at, first), append=len(at))

    def _rare_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words``, and the number of ids of each."""
        pieces, bounds, fixed = [], [0], {}
        for word in words:
            for part in self.cut_special.split(word.decode()):
                if part in self.special:
                    fixed[len(pieces)] = self.special[part]
                    pieces.append(b"-")
                else:
                    pieces += [bytes(map(self.byte_of.get, p)) for p, _ in self.split(self.normalise(part)) if p]
            bounds.append(len(pieces))
        ids, sizes = self.merges.encode(np.frombuffer(b"".join(pieces), np.uint8),
                                        np.array([*map(len, pieces)], np.int64))
        ids[(np.cumsum(sizes) - sizes)[[*fixed]]] = [*fixed.values()]
        return ids, run_sums(sizes, np.array(bounds))

    def keep(self, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        """Store the new words' ids: ids[start[k]:start[k] + length[k]] for word k."""
        raise NotImplementedError


class SpacedWordCounts(PieceTable):
    """Tokens of each distinct word together with the white space before it."""

    spaced = True

    def forget(self) -> None:
        super().forget()
        self.counts = np.zeros(0, np.int32)

    def keep(self, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        self.counts = np.concatenate((self.counts, length.astype(np.int32)))

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text.

        A text is cut after each word, unless the word ends in white space outside
        ASCII, which the tokenizer joins with what follows.
        """
        ends = split_words(data, offsets).end
        cut = data[ends - 1]
        before, third = data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
        wide = ((before == 0xC2) & ((cut == 0x85) | (cut == 0xA0))
                | (third == 0xE2) & ((before == 0x80) & ((cut <= 0x8A) | (cut == 0xA8) | (cut == 0xA9) | (cut == 0xAF))
                                     | (before == 0x81) & (cut == 0x9F))
                | (third == 0xE1) & (before == 0x9A) & (cut == 0x80)
                | (third == 0xE3) & (before == 0x80) & (cut == 0x80))
        cuts = np.zeros(len(data) + 1, bool)
        cuts[ends[~wide]] = cuts[offsets] = True
        ends = np.flatnonzero(cuts)
        number = self.numbers(data, ends[:-1], ends[1:])
        return run_sums(self.counts[number], np.searchsorted(ends, offsets))


class WordIds(PieceTable):
    """Ids of each distinct word under a tokenizer that lower-cases and drops white space."""

    spaced = False

    def forget(self) -> None:
        super().forget()
        self.start, self.length, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def keep(self, ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
        self.start = np.concatenate((self.start, (start + len(self.ids)).astype(np.int32)))
        self.length = np.concatenate((self.length, length.astype(np.int32)))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin and end."""
        words = split_words(data, offsets)
        number = self.numbers(data, words.start, words.end)
        length = self.length[number]
        ends = np.concatenate(([0], np.cumsum(length)))
        return self.ids[ragged_positions(self.start[number], length)], ends[words.bounds]


@lru_cache(maxsize=2)
def spaced_word_counts(text: str) -> SpacedWordCounts:
    """The worker's own table, kept from task to task."""
    return SpacedWordCounts(text)


@lru_cache(maxsize=2)
def word_ids(text: str) -> WordIds:
    """The worker's own table, kept from task to task."""
    return WordIds(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """UTF-8 bytes and tokens of each text of ``docs`` (doc_id, text), and whether it exceeds ``limit``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  Null texts count as
    empty and have no tokens; repeated rows are counted each; other columns are ignored.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = spaced_word_counts(tokenizer)
        for batch in batches:
            for part in text_slices(batch["text"]):
                tokens = table.count(part.data, part.offsets)
                yield pa.record_batch([batch["doc_id"][part.first:part.last], pa.array(np.diff(part.offsets)),
                                       pa.array(tokens), pa.array(tokens > limit)],
                                      names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        counts, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
