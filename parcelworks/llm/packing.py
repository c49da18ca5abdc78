"""Packing tokenised documents into fixed-size training sequences.

Documents become pieces of at most one sequence.  How many pieces have each length
is all that packing needs to know: from the longest length to the shortest, pieces go
to the shortest open sequences that still have room, whole groups of equal sequences
at a time.  The plan's size depends on the sequence length only, never on the corpus;
each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import text_slices
from parcelworks.llm.tokens import read_tokenizer, word_ids
from parcelworks.session import ensure_lineage_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_OF_DOCUMENT,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens, cut into pieces of ``capacity`` tokens and a rest.

    ``end_id`` closes every document, so that a null or empty text is one token.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit integers.
    ``part`` and ``part_rank`` number the pieces of one length within the task that
    made them.  Repeated rows give repeated pieces.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = word_ids(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                ids, bounds = table.encode(texts.data, texts.offsets)
                rows = []
                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), capacity):
                        piece = own[start:start + capacity]
                        rows.append((texts.first + k, start, len(piece), zlib.crc32(piece.tobytes()), len(own),
                                     part, int(seen[len(piece)])))
                        seen[len(piece)] += 1
                doc, *rest = (pa.array(x, pa.int64()) for x in zip(*rows))
                yield pa.record_batch([batch["doc_id"].take(doc), *rest], names=[
                    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "part_rank"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, part_rank long")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    Each row (length, rank, sequence, offset) says that the pieces of that length from
    that rank on stand at ``offset`` in the sequences from ``sequence`` on, one in each,
    until the next row of the same length.  Rows are in order of length and rank.
    """
    rows, open_groups, sequences = [], [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if open_groups and open_groups[0][0] + length <= capacity:
                used, first, size = heapq.heappop(open_groups)
            else:
                used, first, size = 0, sequences, left
                sequences += left
            placed = min(size, left)
            if placed < size:
                heapq.heappush(open_groups, (used, first + placed, size - placed))
            rows.append((length, rank, first, used))
            heapq.heappush(open_groups, (used + length, first, placed))
            rank, left = rank + placed, left - placed
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces from :func:`token_pieces`.

    ``pieces`` is read twice and must not change in between: pass a checkpointed or
    written table.  Pieces of equal length are interchangeable, so ties cost nothing.
    """
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (pieces.groupBy("length", "part").count()
             .withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    first = np.searchsorted(plan[:, 0], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, rank = length.to_numpy(), rank.to_numpy()
        row = np.zeros(len(size), np.int64)
        for own in np.unique(size):
            a, b = first[own], first[own + 1]
            row[size == own] = a + np.searchsorted(plan[a:b, 1], rank[size == own], "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + rank - plan[row, 1], "offset": plan[row, 3]})

    return (pieces.join(parts.select("length", "part", "before"), ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("part_rank")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of at most ``capacity`` tokens holding every token of ``docs`` (doc_id, text) once.

    Returns one row per piece with its place: tokens ``start`` to ``start + length`` of
    the document stand at ``offset`` in sequence ``sequence_id``.  No documents give no rows.
    """
    ensure_lineage_dir(docs.sparkSession)
    return pack_pieces(token_pieces(docs, tokenizer, capacity=capacity).checkpoint(), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens of the 49k word vocabulary."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer("word_bpe_49k.json"))
