"""Encoding and decoding with a public sentencepiece vocabulary of the merge type.

Symbols of a word start as its characters.  An agenda holds every pair of neighbouring
symbols that together form a piece, best score first and leftmost among equals; the first
pair is merged, its new neighbours join the agenda, and so on until it is empty.
Characters without a piece are written as bytes.  Texts are first cut where no piece has
the same two neighbours, before most spaces for one, so each distinct word is encoded
once per worker.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelworks.llm.textbatch import WordTable, ragged_positions, run_sums, text_slices

#: The vocabulary's sign for a space.
SPACE_SIGN = "▁"
_LEFT_BITS = 40
#: A character of no piece.  In front of a word it keeps the library from joining the word with its own first space.
_GUARD = "\x01"

# Each byte that does not continue a character reads as one replacement character.
codecs.register_error("replace_byte", lambda error: ("�", error.start + 1))


def read_piece_model(name: str, folder: str | None = None) -> bytes:
    """The model file ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceVocabulary(WordTable):
    """The pieces of one model, and the ids of each distinct word a worker has met."""

    LIMIT = 1 << 21

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.library.is_byte, self.byte_ids)):
            raise ValueError("the vocabulary must have a piece for every byte")
        special = {i for i in every if self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)}
        surface = {i: self.library.id_to_piece(i).replace(SPACE_SIGN, " ") for i in every if i not in special}
        self.symbols = {piece: i for i, piece in surface.items()}
        self._index_pairs()
        spoken = {**{i: piece.encode() for i, piece in surface.items()},
                  **{i: bytes([b]) for b, i in enumerate(self.byte_ids)}, self.library.unk_id(): " ⁇ ".encode()}
        texts = [spoken.get(i, b"") for i in every]
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_length = np.array([*map(len, texts)], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.marks = np.array([self.library.is_control(i) for i in every])
        self.spaced = np.array([surface.get(i, "").startswith(" ") for i in every])
        #: Which bytes follow one another in some piece or within a character; texts can be cut between others.
        self.together = np.zeros((256, 256), bool)
        self.together[0x80:, 0x80:0xC0] = True
        for piece in map(str.encode, self.symbols):
            self.together[[*piece[:-1]], [*piece[1:]]] = True
        super().__init__()

    def _index_pairs(self) -> None:
        """For each pair of symbols that form a piece: the piece's place by score, and its id."""
        scores = {i: self.library.get_score(i) for i in self.symbols.values()}
        place = {score: k for k, score in enumerate(sorted({*scores.values()}, reverse=True))}
        self.joined = {}
        for piece, number in self.symbols.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    self.joined[left, right] = place[scores[number]], number

    def _symbol(self, text: str) -> int | None:
        """A piece's id; a character without a piece is its own complement."""
        return self.symbols.get(text, ~ord(text) if len(text) == 1 else None)

    def encode_word(self, word: str) -> list[int]:
        """The ids of ``word``, in which spaces stand for the vocabulary's space sign."""
        ids, size, joined = [self._symbol(c) for c in word], len(word), self.joined
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        agenda = [found[0] << _LEFT_BITS | k for k, pair in enumerate(zip(ids, ids[1:])) if (found := joined.get(pair))]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry & ((1 << _LEFT_BITS) - 1)
            right = after[left]
            found = joined.get((ids[left], ids[right])) if ids[left] is not None and right < size else None
            if not found or found[0] != entry >> _LEFT_BITS:
                continue  # one of the two has been merged since
            ids[left], ids[right] = found[1], None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if pair := joined.get((ids[left], ids[following])):
                    heappush(agenda, pair[0] << _LEFT_BITS | left)
            if (previous := before[left]) >= 0 and (pair := joined.get((ids[previous], ids[left]))):
                heappush(agenda, pair[0] << _LEFT_BITS | previous)
        return [i for symbol in ids if symbol is not None
                for i in ([symbol] if symbol >= 0 else map(self.byte_ids.__getitem__, chr(~symbol).encode()))]

    def forget(self) -> None:
        super().forget()
        self.start, self.length, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.wrong = np.zeros(0, bool)

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new words, and note where the library has other ids for them."""
        words = [data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist())]
        found, guard = [*map(self.encode_word, words)], self.library.encode(_GUARD)
        expected = self.library.encode([_GUARD + word for word in words], num_threads=1)
        self.wrong = np.concatenate((self.wrong, [guard + own != ids for own, ids in zip(found, expected)]))
        length = np.array([*map(len, found)], np.int64)
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(length) - length))
        self.length = np.concatenate((self.length, length))
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids in found for i in ids), np.int32, length.sum())))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts from ``with_spaces`` one after another, where each text's ids begin and end, and whether the library agrees."""
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = ~self.together[data[:-1], data[1:]]
        cuts[offsets] = True
        edges = np.flatnonzero(cuts)
        number = self.numbers(data, edges[:-1], edges[1:])
        length = self.length[number]
        ends = np.concatenate(([0], np.cumsum(length)))
        bounds = np.searchsorted(edges, offsets)
        return (self.ids[ragged_positions(self.start[number], length)], ends[bounds],
                run_sums(self.wrong[number], bounds) == 0)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of runs of ids; the space in front of a text is dropped.

        Begin and end marks have no text, also between the bytes of one character, and bytes
        that form no character read as U+FFFD.
        """
        length = self.piece_length[ids]
        data = self.piece_bytes[ragged_positions(self.piece_start[ids], length)].tobytes()
        ends = np.concatenate(([0], np.cumsum(length)))
        spoken = np.flatnonzero(np.append(~self.marks[ids], True))
        drops = np.append(self.spaced[ids], False)[spoken[np.searchsorted(spoken, bounds[:-1])]]
        return [data[a:b].decode(errors="replace_byte")[drop and a < b:]
                for a, b, drop in zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist(), drops.tolist())]


def with_spaces(texts: pa.Array) -> pa.Array:
    """Texts as the vocabulary reads them: a space in front unless empty, and spaces for its space signs."""
    front, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(front, pc.replace_substring(texts, SPACE_SIGN, " "), nothing)
    return pc.if_else(pc.equal(texts, nothing), nothing, joined)


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> PieceVocabulary:
    """The worker's own vocabulary, kept from task to task."""
    return PieceVocabulary(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of each text of ``docs`` (doc_id, text), and the text that they decode to.

    ``agrees`` says whether the sentencepiece library has the same ids for all words of the
    text; it encodes the new words of every batch too.  Null texts count as empty and have
    no ids.  Repeated rows are encoded each; other columns are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(model)
        for batch in batches:
            for part in text_slices(with_spaces(batch["text"].cast(pa.large_string()).fill_null(""))):
                ids, bounds, agrees = vocabulary.encode(part.data, part.offsets)
                yield pa.record_batch([batch["doc_id"][part.first:part.last],
                                       pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                                       pa.array(vocabulary.decode(ids, bounds), pa.string()), pa.array(agrees)],
                                      names=["doc_id", "ids", "decoded", "agrees"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>, decoded string, agrees boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids under the 32k vocabulary, and digest of the text they give back."""
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), read_piece_model("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees")
