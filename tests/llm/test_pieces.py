"""Piece ids and texts against the sentencepiece library, on made-up texts of odd characters."""

import random

import numpy as np
import pyarrow as pa
import pytest

from parcelworks.llm import pieces
from parcelworks.llm.textbatch import text_slices

PARTS = [" ", "  ", "    ", "\n", "\t", "▁", "\r", ";", "a", "b", "the", "ing", "é", "é", "日本", "　", "\x00", "\x01", "1", "23",
         "<s>", "</s>", "<0x0A>", "🙂", "ﬁ", "�", "{", "}", "\xa0", "xxxxx", "؀"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary(pieces.read_piece_model("piece_bpe_32k.model"))


def made_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(count)] + ["", "a" * 30_000, " " * 3333, "ab" * 9999]


def test_ids_and_texts_match_the_library(vocabulary):
    texts = made_texts(20_000)
    expected = vocabulary.library.encode(texts)
    for part in text_slices(pieces.with_spaces(pa.array(texts, pa.large_string())), limit=50_000):
        ids, bounds, agrees = vocabulary.encode(part.data, part.offsets)
        own = expected[part.first:part.last]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == own and agrees.all()
        assert vocabulary.decode(ids, bounds) == vocabulary.library.decode(own)


def test_any_ids_decode_like_the_library(vocabulary):
    rng, marks = random.Random(4), {vocabulary.library.bos_id(), vocabulary.library.eos_id()}
    made = [[i for i in rng.choices([*range(270), 28705, 9999], k=rng.randint(0, 9)) if i not in marks] for _ in range(20_000)]
    made += [[1, 28705, 264, 2], [1], [2, 1, 264], [28705], [35, 35]]
    bounds = np.cumsum([0, *map(len, made)])
    assert vocabulary.decode(np.array([i for ids in made for i in ids]), bounds) == vocabulary.library.decode(made)


def test_words_of_a_wrong_vocabulary_are_reported(vocabulary):
    other = pieces.PieceVocabulary(pieces.read_piece_model("piece_bpe_32k.model"))
    other.joined = {}
    part, = text_slices(pieces.with_spaces(pa.array(["the", "日"], pa.large_string())))
    assert other.encode(part.data, part.offsets)[2].tolist() == [False, True]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "a b", None), (2, "", "y"), (3, "né▁ \n", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = pieces.encode_texts(docs, pieces.read_piece_model("piece_bpe_32k.model")).collect()
    assert [(r.doc_id, r.decoded, r.agrees) for r in found] == [
        (1, "", True), (1, "", True), (None, "a b", True), (2, "", True), (3, "né  \n", True)]
    assert pieces.encode_texts(docs.limit(0), pieces.read_piece_model("piece_bpe_32k.model")).count() == 0
