"""Finding benchmark questions in training documents, also with other numbers and names.

Words become template tokens: numbers, units and names turn into typed placeholders,
other words are lower-cased without the punctuation around them.  Windows of template
tokens are matched by hash between documents and benchmark items.  Windows that line
up with one another form one copy of an item; there each value of the item must always
be replaced by the same value, as in a question that was given new parameters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import LOWER, hash_spans, mixed, split_words, text_slices
from parcelworks.session import ensure_lineage_dir

WINDOW = 8
#: Shorter items, such as "Yes" or "The sun", are ordinary words of any text and prove no copy.
LEAST_WORDS = 3
#: Share of an item's windows that one copy must hold.
LEAST_COVERAGE = 0.5
NUMBER, UNIT, NAME = 1, 2, 3
#: Units of measure and money that count as a placeholder.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "miles", "mg", "g", "kg", "lb", "lbs", "pounds",
         "ml", "l", "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "cents", "dollars", "euros", "usd", "eur", "gbp", "percent", "degrees", "mph", "kmh")
#: Bits of the filter that spares most document windows the shuffle.
_FILTER_BITS = 24

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UNIT_TEXT = np.frombuffer(" ".join(UNITS).encode(), np.uint8)


def _unit_hashes() -> np.ndarray:
    words = split_words(_UNIT_TEXT, np.array([0, len(_UNIT_TEXT)]))
    return np.sort(hash_spans(_UNIT_TEXT, words.start, words.end))


def template_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's template token, placeholder type (0: none) and own hash, and the bounds of each text.

    A name is a capitalised word that does not open a sentence.  Words without a letter
    or digit are left out.
    """
    words = split_words(data, offsets)
    letters = np.concatenate(([0], np.cumsum(_ALNUM[data])))
    real = letters[words.end] > letters[words.start]
    start, end = words.start[real], words.end[real]
    bounds = np.concatenate(([0], np.cumsum(real)))[words.bounds]
    stop = np.isin(data[end - 1], np.frombuffer(b".!?:", np.uint8))
    at = np.flatnonzero(_ALNUM[data])
    start, end = at[np.searchsorted(at, start)], at[np.searchsorted(at, end) - 1] + 1
    own = hash_spans(LOWER[data], start, end)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    opens = np.concatenate(([True], stop[:-1])) if len(stop) else stop
    opens[bounds[:-1][bounds[:-1] < len(opens)]] = True
    first, second = data[start], data[np.minimum(start + 1, len(data) - 1)] if len(data) else data[start]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second < 0x9F)
    kind = np.zeros(len(start), np.int64)
    kind[capital & ~opens] = NAME
    units = _unit_hashes()
    kind[units[np.minimum(np.searchsorted(units, own), len(units) - 1)] == own] = UNIT
    kind[digits[end] > digits[start]] = NUMBER
    return np.where(kind > 0, kind.astype(np.uint64), own), kind, own, bounds


def window_hashes(tokens: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` tokens within one text, and the position where it begins."""
    room = max(len(tokens) - size + 1, 0)
    total = np.zeros(room, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + tokens[k:k + room]
    left = np.repeat(bounds[1:], np.diff(bounds))[:room] - np.arange(room)
    at = np.flatnonzero(left >= size)
    return mixed(total[at]), at


def template_windows(docs: DataFrame, key: str, size: int, wanted: bytes | None = None,
                     literal: list[int] | None = None) -> DataFrame:
    """Windows of the texts of ``docs``: key, position, hash, and values at their placeholders.

    Windows in which over half the tokens are placeholders say too little as templates, and
    texts shorter than a window have none; these are hashed by their own words instead, and
    ``literal`` is then the number of words (else 0); those of fewer than LEAST_WORDS are not
    searched.  Texts to search are given those numbers
    in ``literal``, and all their runs of so many words are hashed.  ``wanted`` holds the
    filter from :func:`window_filter`.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.frombuffer(wanted, np.uint8)
        for batch in batches:
            for part in text_slices(batch["text"]):
                tokens, kind, own, bounds = template_tokens(part.data, part.offsets)
                slots = np.concatenate(([0], np.cumsum(kind > 0)))
                values = np.concatenate((np.where(kind > 0, own, 0).view(np.int64), np.zeros(size, np.int64)))
                for words in (0, *(range(LEAST_WORDS, size + 1) if literal is None else literal)):
                    hashes, at = window_hashes(~own if words else tokens, bounds, words or size)
                    if bits is not None:
                        bit = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
                        held = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
                        hashes, at = hashes[held], at[held]
                    text = np.searchsorted(bounds, at, "right") - 1
                    if words in (0, size):
                        held = (2 * (slots[at + size] - slots[at]) > size) == (words > 0)
                    else:
                        held = np.diff(bounds)[text] == words
                    if not words or literal is None:
                        hashes, at, text = hashes[held], at[held], text[held]
                    slot_values = values[at[:, None] + np.arange(size)] * (words == 0)
                    yield pa.record_batch([
                        batch[key].take(pa.array(text + part.first)), pa.array(at - bounds[text]), pa.array(hashes.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * size), pa.array(slot_values.ravel())),
                        pa.array(np.full(len(at), words))], names=[key, "position", "window", "slot_values", "literal"])

    return docs.select(key, "text").mapInArrow(windows, f"{key} long, position long, window long, slot_values array<long>, literal long")


def window_filter(windows: DataFrame) -> bytes:
    """A bitmap of two megabytes, whatever the number of windows: a clear bit means no such window."""
    bit = F.shiftrightunsigned("window", 64 - _FILTER_BITS) + 1
    rows = (windows.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bits = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for row in rows:
        own = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(own):row["bucket"] * len(own)] = own
    return bits.tobytes()


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                          least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Copies of benchmark items (item_id, text) in documents (doc_id, text).

    One row per document and item: the different windows of the item found in the best copy,
    their share of the item's windows, and whether its numbers, units or names were changed.
    Words put in or left out move the rest of a copy, so alignments up to ``size`` words
    apart count together.  Where one alignment replaces a value by different ones, only its
    windows with the original values count.  Windows made up mostly of values, and items of
    fewer than ``size`` words, are found in their own words only; a copy that holds enough of
    the other windows does not need them.  Null and empty texts match nothing; repeated rows
    change no figure but are each part of the search.
    """
    ensure_lineage_dir(docs.sparkSession)
    items = template_windows(benchmark.dropDuplicates(["item_id", "text"]), "item_id", size)
    literal = sorted(r["literal"] for r in items.where("literal > 0").select("literal").distinct().collect())
    found = template_windows(docs, "doc_id", size, window_filter(items), literal).drop("literal")
    items = items.withColumnsRenamed({"position": "item_position", "slot_values": "item_values"})
    template = F.when(F.col("literal") == 0, F.col("item_position"))
    total = items.groupBy("item_id").agg(F.size(F.collect_set("item_position")).alias("all_windows"),
                                         F.size(F.collect_set(template)).alias("all_templates"))
    alignment = ["doc_id", "item_id", "shift"]
    pairs = (found.join(items, "window")
             .withColumn("shift", F.col("position") - F.col("item_position"))
             .withColumn("changed", F.col("slot_values") != F.col("item_values"))
             .dropDuplicates([*alignment, "item_position", "changed"])
             .checkpoint())  # read twice below; the texts are read once
    mixed_up = (pairs.select(*alignment, F.explode(F.arrays_zip("item_values", "slot_values")).alias("slot"))
                .where("slot.item_values <> 0")
                .groupBy(*alignment, "slot.item_values")
                .agg(F.min("slot.slot_values").alias("low"), F.max("slot.slot_values").alias("high"))
                .where("low <> high").select(*alignment, F.lit(True).alias("mixed_up")).distinct())

    def share(part: str, whole: str) -> Column:
        return F.struct(F.coalesce(F.try_divide(part, whole), F.lit(0.0)).alias("coverage"), F.col(part).cast("long").alias("windows"),
                        F.col(whole).cast("long").alias("item_windows"), "changed")

    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    return (pairs.join(mixed_up, alignment, "left").where("mixed_up is null or not changed")
            .withColumn("apart", (F.col("shift") - F.lag("shift").over(by_shift) > size).cast("int"))
            .withColumn("copy", F.coalesce(F.sum("apart").over(by_shift), F.lit(0)))
            .groupBy("doc_id", "item_id", "copy")
            .agg(F.size(F.collect_set("item_position")).alias("windows"), F.size(F.collect_set(template)).alias("templates"),
                 F.bool_or("changed").alias("changed"))
            .join(total, "item_id")
            .select("doc_id", "item_id", F.explode(F.array(share("windows", "all_windows"), share("templates", "all_templates"))).alias("part"))
            .groupBy("doc_id", "item_id").agg(F.max("part").alias("best"))
            .select("doc_id", "item_id", "best.windows", "best.item_windows", "best.coverage", "best.changed")
            .where(F.col("coverage") >= least_coverage))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a copy of a benchmark item.

    Rows under one doc_id are one document; those without an id stay.
    """
    return docs.join(find_benchmark_copies(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/benchmark.parquet"))
