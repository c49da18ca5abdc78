"""What each quality filter removes, alone and behind the others, in every order.

A counting Bloom sketch of text hashes comes first.  A text one of whose counters stands
at one has no copy, so only the others, possible repeats, are shuffled to find the
smallest id of each exact text.  Every document then has a mask of the filters it fails.
Masks are counted, and all orders of the filters follow from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import hash_spans, run_sums, split_words, text_slices
from parcelworks.session import new_run_dir

#: A: too short, B: repetitive, C: mostly capitals, D: holds code or markup signs, E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SIGNS = "#$%&*|"

#: Counters of the sketch that each text raises, and how many there are for each text.
PROBES, COUNTERS_PER_TEXT = 3, 8
#: At most so many counters, or 32 MB once packed.  Beyond 32 million texts more of them count as possible repeats.
MOST_COUNTER_BITS = 28

_CAPITAL, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_CAPITAL[65:91] = True
_SIGN[[*SIGNS.encode()]] = True


def text_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, a bit for each of the first four filters that it fails.

    Distinct words are counted by hashes of at least 40 bits.
    """
    words = split_words(data, offsets)
    count = np.diff(words.bounds)
    bits = max(1, len(count).bit_length())
    owner = np.repeat(np.arange(len(count), dtype=np.uint64), count)
    keys = np.sort(owner << np.uint64(64 - bits) | hash_spans(data, words.start, words.end) >> np.uint64(bits))
    new = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)]]
    distinct = np.bincount((new >> np.uint64(64 - bits)).astype(np.int64), minlength=len(count))
    characters = run_sums((data & 0xC0) != 0x80, offsets)
    failed = [count < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * count,
              100 * run_sums(_CAPITAL[data], offsets) > MOST_CAPITALS_PERCENT * characters, run_sums(_SIGN[data], offsets) > 0]
    return sum(part.astype(np.int32) << k for k, part in enumerate(failed))


def _counters(digest: Column, bits: int) -> Column:
    step = F.shiftrightunsigned(digest, 32).bitwiseOR(F.lit(1))
    return F.array(*((digest + F.lit(k) * step).bitwiseAND(F.lit((1 << bits) - 1)) for k in range(PROBES)))


def shared_counters(digests: DataFrame, bits: int) -> np.ndarray:
    """One bit for each of 2**bits counters: whether two rows of ``digests`` (digest) or more raised it.

    Each task counts its own rows; the counts are then added up, and packed to 64 counters a row.
    """
    counted = (digests.select(F.explode(F.array_distinct(_counters(F.col("digest").bitwiseAND(F.lit((1 << 62) - 1)), bits))).alias("counter"))
               .groupBy("counter").count().where("count > 1"))
    packed = (counted.groupBy(F.shiftright("counter", 6).alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(counter & 63 as int))")).alias("word"))).toArrow()
    sketch = np.zeros(max(1, (1 << bits) >> 6), np.int64)
    sketch[packed["place"].to_numpy()] = packed["word"].to_numpy()
    return sketch


def may_repeat(digest: np.ndarray, sketch: np.ndarray, bits: int) -> np.ndarray:
    """Whether all counters of each digest were raised twice or more; never false for a text with a copy."""
    digest = digest & ((1 << 62) - 1)
    found = np.ones(len(digest), bool)
    for k in range(PROBES):
        at = (digest + k * (digest >> 32 | 1)) & ((1 << bits) - 1)
        found &= (sketch[at >> 6] >> (at & 63) & 1).astype(bool)
    return found


def failure_masks(docs: DataFrame) -> DataFrame:
    """``part`` (the language) and the ``mask`` of failed filters of each document of ``docs`` (doc_id, lang, text).

    A document fails the last filter if a smaller doc_id has exactly its text.  So rows
    repeated under one doc_id, and rows without one, are no copies of one another, but
    copies of smaller ids.  Null texts count as empty, null languages as the empty string.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("digest"))
    bits = min(MOST_COUNTER_BITS, max(6, (COUNTERS_PER_TEXT * docs.count() - 1).bit_length()))
    sketch = spark.sparkContext.broadcast(shared_counters(rows.select("digest"), bits))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats = may_repeat(batch["digest"].to_numpy(), sketch.value, bits)
            for part in text_slices(batch["text"]):
                own = slice(part.first, part.last)
                text = batch["text"].take(pa.array(np.arange(part.first, part.last), mask=~repeats[own]))
                yield pa.record_batch([batch["doc_id"][own], batch["part"][own], batch["digest"][own], text,
                                       pa.array(text_failures(part.data, part.offsets))],
                                      names=["doc_id", "part", "digest", "repeat", "mask"])

    folder = new_run_dir(spark, "filter-audit")
    rows.mapInArrow(marked, "doc_id long, part string, digest long, repeat string, mask int").write.parquet(folder)
    found = spark.read.parquet(folder)
    first = (found.where("repeat is not null").groupBy("repeat").agg(F.min("doc_id").alias("doc_id"))
             .select("doc_id", F.xxhash64("repeat").alias("digest"), F.lit(True).alias("first")))
    copy = F.expr("repeat is not null and doc_id is not null and first is null")
    return (found.join(first, ["doc_id", "digest"], "left")
            .select("doc_id", "part", (F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("mask")))


def step_effects() -> list[tuple]:
    """What happens to a document with each mask at each step of each order of FILTERS.

    mask, filter_order, step, then 1 or 0 for kept, removed, redundant and unique_fails, and in
    how many of all orders the step's filter is the one that removes the document.
    """
    orders, rows = ["".join(p) for p in permutations(FILTERS)], []
    for mask in range(1 << len(FILTERS)):
        failed = {f for k, f in enumerate(FILTERS) if mask >> k & 1}
        for order in orders:
            for step, name in enumerate(order, 1):
                earlier, fails = bool(failed & {*order[:step - 1]}), name in failed
                rows.append((mask, order, step, int(not earlier and not fails), int(not earlier and fails),
                             int(earlier and fails), int(failed == {name}), len(orders) // len(failed) if fails else 0))
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order of FILTERS, for each language of ``docs``.

    ``labels`` (doc_id, quality, toxic) says which removed documents were good or toxic;
    repeated labels count once, and as 1 if one of them is 1.  An empty table has no rows.
    """
    label = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    counts = (failure_masks(docs).join(label, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("n"), *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("quality", "toxic"))))
    effects = docs.sparkSession.createDataFrame(
        step_effects(), "mask int, filter_order string, step int, kept int, removed int, redundant int, unique_fails int, shapley int")
    return (counts.join(F.broadcast(effects), "mask").groupBy("part", "filter_order", "step")
            .agg(*(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")),
                 F.sum(F.col("quality") * F.col("removed")).alias("good_lost"),
                 F.sum(F.col("toxic") * F.col("removed")).alias("toxic_lost"),
                 F.sum(F.col("n") * F.col("shapley")).alias("shapley")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(*(spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "labels")))
