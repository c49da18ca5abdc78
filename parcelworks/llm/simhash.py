"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most four bits agree on at least three of seven
blocks of bits.  Fingerprints are therefore grouped by every choice of three blocks,
and only those in one group are compared.  Links are then followed to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import LOWER, text_slices
from parcelworks.session import ensure_lineage_dir

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
#: Fingerprints compared within one task at a time; larger groups are compared chunk by chunk.
CHUNK = 16_384
#: Up to this size a group's links are all reported, beyond it only enough to connect it.
_SMALL = 8


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``words`` words, or of the whole sequence if it is shorter."""
    tokens = text.split()
    joined, hashed = b" ".join(tokens), xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return np.array([hashed(joined, HASH_SEED)] if tokens else [], np.uint64)
    ends = (np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))) + np.arange(len(tokens))).tolist()
    begins = [0, *(e + 1 for e in ends[:-words])]
    return np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(begins, ends[words - 1:])], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits set in over half of ``hashes``, as a signed 64-bit number; zero for none."""
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        part = hashes[k:k + 4096]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint as a long; null texts count as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                low, at = LOWER[part.data].tobytes(), part.offsets.tolist()
                values = [fingerprint(shingle_hashes(low[a:b], words)) for a, b in zip(at[:-1], at[1:])]
                yield pa.record_batch([batch["doc_id"][part.first:part.last], pa.array(values, pa.int64())],
                                      names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


def block_masks(most_bits: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - most_bits`` blocks, as signed 64-bit numbers."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - most_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(bits: np.ndarray, node: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what all links of the group connect, fewer than it has members."""
    while len(bits) > 1:
        reached, bits, node = [(bits[0], node[0])], bits[1:], node[1:]
        while reached and len(bits):
            own, name = reached.pop()
            near = _distance(bits, own) <= most_bits
            if near.any():
                yield np.full(near.sum(), name), node[near]
                reached += zip(bits[near], node[near])
                bits, node = bits[~near], node[~near]


def _group_links(group: np.ndarray, bits: np.ndarray, node: np.ndarray, most_bits: int):
    """Links within each group; rows come in order of group."""
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    size = np.diff(first, append=len(group))
    for a, n in zip(first[size > _SMALL].tolist(), size[size > _SMALL].tolist()):
        yield from _spanning_links(bits[a:a + n], node[a:a + n], most_bits)
    small = np.repeat(size <= _SMALL, size)
    group, bits, node = group[small], bits[small], node[small]
    for apart in range(1, _SMALL):
        near = np.flatnonzero((group[apart:] == group[:-apart])
                              & (_distance(bits[apart:], bits[:-apart]) <= most_bits))
        yield node[near], node[near + apart]


def _compare(rows: DataFrame, most_bits: int, chunk_rows: int) -> DataFrame:
    """Links between rows (group, bits, node) of one group.

    A group is compared as it streams by.  Once it exceeds a chunk, its rows are passed
    on instead, numbered by chunk, with ``a`` null.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(a, b, group=None, bits=None, chunk=None):
            columns = [a, b, group, bits, chunk]
            return pa.record_batch([pa.nulls(len(b), pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns],
                                   names=["a", "b", "group", "bits", "chunk"])

        held, large, chunk = np.zeros((3, 0), np.int64), None, 0
        for batch in batches:
            held = np.concatenate((held, [batch[c].to_numpy() for c in ("group", "bits", "node")]), axis=1)
            while held.shape[1]:
                if held[0, 0] == large:  # the rest of a group that is passed on
                    same = int(np.searchsorted(held[0] != large, True))
                    part, held = held[:, :min(same, chunk_rows)], held[:, min(same, chunk_rows):]
                    yield table(None, part[2], part[0], part[1], np.full(part.shape[1], chunk))
                    chunk += 1
                    continue
                begins = np.flatnonzero(held[0] != held[0, -1])
                last = int(begins[-1]) + 1 if len(begins) else 0
                if last:
                    for a, b in _group_links(*held[:, :last], most_bits):
                        yield table(a, b)
                    held = held[:, last:]
                if held.shape[1] <= chunk_rows:
                    break
                large, chunk = held[0, 0], 0
        if held.shape[1]:
            for a, b in _group_links(*held, most_bits):
                yield table(a, b)

    return (rows.repartition("group").sortWithinPartitions("group")
            .mapInArrow(links, "a long, b long, group long, bits long, chunk long"))


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS, blocks: int | None = None,
                      chunk_rows: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect the rows of ``distinct`` (bits, node) within ``most_bits`` bits.

    More ``blocks`` make smaller groups and more rows; the links connect the same nodes.
    """
    keys = [F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(mask).cast("long")))
            for k, mask in enumerate(block_masks(most_bits, blocks or most_bits + 3))]
    compared = _compare(distinct.select(F.explode(F.array(*keys)).alias("group"), "bits", "node"),
                        most_bits, chunk_rows).checkpoint()
    later = compared.where("a is null")
    chunks = later.groupBy("group").agg(F.max("chunk").alias("last"))
    pairs = later.join(chunks, "group").select(
        "bits", F.col("b").alias("node"), "group", "chunk", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
    rest = _compare(pairs.select(
        F.xxhash64("group", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("group"), "bits", "node"),
        most_bits, 2 * chunk_rows)  # room for two whole chunks, so that none is passed on again
    return compared.where("a is not null").select("a", "b").union(rest.select("a", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    Every round links the neighbours of a node to the smallest among them, first those
    above the node, then those below, until nothing changes.  Rounds grow with the
    logarithm of the longest chain.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        before = now


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint and component of every document of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most ``most_bits`` bits.  Equal fingerprints are compared once, so copies cost
    nothing.  Texts without words, null ones too, share the fingerprint zero.  Documents
    without an id link nothing; their component is null unless another document has their
    fingerprint.
    """
    ensure_lineage_dir(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    distinct = marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    components = connected_components(fingerprint_links(distinct, most_bits))
    return (marked.join(distinct.join(components, "node", "left")
                        .select("bits", F.coalesce("component_id", "node").alias("component_id")), "bits", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document, by doc_id, of each component.

    Of rows repeated under one doc_id one stays.  All documents without an id stay, as
    there is nothing to tell them apart by.
    """
    kept = near_duplicates(docs).where("component_id = doc_id").select("doc_id")
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
