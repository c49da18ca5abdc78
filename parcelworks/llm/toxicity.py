"""Toxicity by a small bidirectional recurrent network over overlapping windows of words.

A word enters as two embeddings, one of the word and one averaged over its runs of three
characters, so that new endings of a known stem are recognised.  Gated units read each
window in both directions, attention pools them, and a text scores as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.quality import held_out, training_sample
from parcelworks.llm.textbatch import LOWER, WordTable, hash_spans, ragged_positions, row_sums, split_words, text_slices

#: Windows overlap by half, so that every phrase of up to 17 words is whole in one of them.
WINDOW, STEP = 32, 16
WORD_BITS, CHAR_BITS, WIDTH, UNITS = 14, 12, 8, 8
#: Labelled documents of each class to learn from, the first by a hash of their ids.
TRAINING_DOCS = 1_000
#: Rounds of learning, batches in each, and windows in a batch, half of them from toxic texts.
ROUNDS, BATCHES, BATCH = 8, 90, 96
#: Words and character runs in fewer training texts learn no embedding, as they could only be learned by heart.
LEAST_TEXTS = 4
TOXIC_SCORE = 0.7

Model = dict[str, np.ndarray]


def new_model(seed: int = 3) -> Model:
    random = np.random.default_rng(seed)
    sizes = {"words": (1 << WORD_BITS, WIDTH), "chars": (1 << CHAR_BITS, WIDTH), "enter": (2, 2 * WIDTH, 3 * UNITS),
             "again": (2, UNITS, 3 * UNITS), "bias": (2, 3 * UNITS), "attend": (2 * UNITS,), "out": (2 * UNITS,), "constant": (1,)}
    spread = {"words": 0.0, "chars": 0.02}  # words never learned should say nothing
    return {k: (random.normal(size=s) * spread.get(k, 0.3)).astype(np.float32) for k, s in sizes.items()}


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's bucket, the buckets of its character runs, and how many runs it has."""
    data, size = LOWER[data], end - start
    inner = ragged_positions(start, size)
    first, last = np.zeros(len(inner), bool), np.zeros(len(inner), bool)
    ends = np.cumsum(size)
    first[ends - size] = last[ends - 1] = True
    text = data[inner].astype(np.uint32)
    runs = np.where(first, 1, np.roll(text, 1)) * 0x9E3779B1 + text * 0x85EBCA77 + np.where(last, 2, np.roll(text, -1)) * 0xC2B2AE3D
    runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return ((hash_spans(data, start, end) >> np.uint64(64 - WORD_BITS)).astype(np.int64),
            (runs >> np.uint32(32 - CHAR_BITS)).astype(np.int64), size)


def word_inputs(model: Model, word: np.ndarray, runs: np.ndarray, size: np.ndarray) -> np.ndarray:
    own = np.add.reduceat(model["chars"][runs], np.cumsum(size) - size) / size[:, None] if len(size) else np.zeros((0, WIDTH))
    return np.concatenate((model["words"][word], own), axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def windows_of(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and number of words of each window, and the text it is from; every word is in one at least."""
    size = np.diff(bounds)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(size)), count)
    start = bounds[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return start, np.minimum(WINDOW, bounds[text + 1] - start), text


def read_windows(model: Model, gates: np.ndarray, index: np.ndarray, size: np.ndarray, trace: list | None = None):
    """Probability that each window is toxic.

    ``gates`` holds, by direction, each word's part in the gates; ``index`` the word at each
    place of each window, of which the first ``size`` count.  ``trace`` receives what
    learning needs.
    """
    count, length = index.shape
    state, again = np.zeros((2, count, UNITS), np.float32), model["again"]
    states = np.zeros((length, 2, count, UNITS), np.float32)
    for t in range(length):
        back = np.maximum(size - 1 - t, 0)
        here = np.stack((gates[0][index[:, t]], gates[1][index[np.arange(count), back]]))
        past = state @ again
        open_ = _sigmoid(here[..., :2 * UNITS] + past[..., :2 * UNITS])
        keep, reset = open_[..., :UNITS], open_[..., UNITS:]
        new = np.tanh(here[..., 2 * UNITS:] + reset * past[..., 2 * UNITS:])
        if trace is not None:
            trace.append((state, keep, reset, new, past[..., 2 * UNITS:], back))
        state = new + keep * (state - new)
        states[t] = state
    far = np.maximum(size[:, None] - 1 - np.arange(length), 0)
    both = np.concatenate((states[:, 0].transpose(1, 0, 2), states[far, 1, np.arange(count)[:, None]]), axis=2)
    weight = both @ model["attend"]
    weight[np.arange(length) >= size[:, None]] = -np.inf
    weight = np.exp(weight - weight.max(axis=1, keepdims=True))
    weight /= weight.sum(axis=1, keepdims=True)
    pooled = (weight[:, None] @ both)[:, 0]
    if trace is not None:
        trace.append((both, weight, pooled, far))
    return _sigmoid(pooled @ model["out"] + model["constant"])


def evidence(seen: np.ndarray, toxic: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier each bucket is in toxic texts, one of them left out, and whether LEAST_TEXTS texts have it.

    ``seen`` holds bucket * number of texts + text once for each bucket of each text.
    """
    bad, clean = (np.bincount(seen[toxic[seen % len(toxic)] == side] // len(toxic), minlength=size) for side in (True, False))
    odds = np.log((np.maximum(bad - 1, 0) + 0.5) / toxic.sum()) - np.log((clean + 0.5) / (~toxic).sum())
    return odds.astype(np.float32), bad + clean >= LEAST_TEXTS


def learn_windows(model: Model, memory: Model, known: dict[str, np.ndarray], inputs: tuple, index: np.ndarray, size: np.ndarray,
                  label: np.ndarray, rate: float) -> None:
    """One step down the gradient for a batch of windows.

    ``memory`` holds squared gradients so far, ``known`` the embeddings that may learn.
    """
    word, runs, runs_of = inputs
    entered, trace = word_inputs(model, word, runs, runs_of), []
    gates = entered @ model["enter"] + model["bias"][:, None]
    score = read_windows(model, gates, index, size, trace)
    both, weight, pooled, far = trace.pop()
    count, length = index.shape
    error = ((score - label) / count).astype(np.float32)
    slope = {"out": error @ pooled, "constant": error.sum(keepdims=True), "again": np.zeros_like(model["again"])}
    to_pooled = error[:, None] * model["out"]
    to_weight = (both @ to_pooled[..., None])[..., 0]
    to_weight = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
    slope["attend"] = to_weight.ravel() @ both.reshape(-1, 2 * UNITS)
    to_both = weight[..., None] * to_pooled[:, None] + to_weight[..., None] * model["attend"]
    to_state = np.zeros((length, 2, count, UNITS), np.float32)
    to_state[:, 0] = to_both[..., :UNITS].transpose(1, 0, 2)
    inside = np.arange(length) < size[:, None]
    to_state[far[inside], 1, np.nonzero(inside)[0]] = to_both[..., UNITS:][inside]
    steps, carried = np.zeros((2, count, length, 3 * UNITS), np.float32), np.zeros((2, count, UNITS), np.float32)
    for t in reversed(range(length)):
        before, keep, reset, new, past, back = trace[t]
        total = to_state[t] + carried
        to_new = total * (1 - keep) * (1 - new ** 2)
        to_keep = total * (before - new) * keep * (1 - keep)
        to_reset = to_new * past * reset * (1 - reset)
        from_past = np.concatenate((to_keep, to_reset, to_new * reset), axis=2)
        slope["again"] += before.transpose(0, 2, 1) @ from_past
        carried = total * keep + from_past @ model["again"].transpose(0, 2, 1)
        step = np.concatenate((to_keep, to_reset, to_new), axis=2)
        steps[0, :, t] = step[0]
        steps[1, np.arange(count), back] += step[1]
    to_gates = np.stack([row_sums(index.ravel(), own.reshape(-1, 3 * UNITS), gates.shape[1]) for own in steps])
    slope["bias"] = to_gates.sum(axis=1)
    slope["enter"] = entered.T @ to_gates
    to_entered = (to_gates @ model["enter"].transpose(0, 2, 1)).sum(axis=0)
    slope["words"] = row_sums(word, to_entered[:, :WIDTH], 1 << WORD_BITS)
    slope["chars"] = row_sums(runs, np.repeat(to_entered[:, WIDTH:] / runs_of[:, None], runs_of, axis=0), 1 << CHAR_BITS)
    for name, rows in known.items():
        slope[name][~rows] = 0
    for name, own in slope.items():
        memory[name] += own ** 2
        model[name] -= (rate * own / (np.sqrt(memory[name]) + 1e-6)).astype(np.float32)


class WordGates(WordTable):
    """Each distinct word's part in the gates of both directions."""

    LIMIT = 1 << 17

    def __init__(self, model: Model):
        self.model = model
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.gates = np.zeros((2, 0, 3 * UNITS), np.float32)

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        entered = word_inputs(self.model, *word_features(data, start, end))
        own = entered @ self.model["enter"] + self.model["bias"][:, None]
        self.gates = np.concatenate((self.gates, own), axis=1)


def score_slice(table: WordGates, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The score of each text's worst window; texts without words score 0."""
    words = split_words(data, offsets)
    number = table.numbers(data, words.start, words.end)
    start, size, text = windows_of(words.bounds)
    score = np.zeros(len(offsets) - 1)
    order = np.argsort(size, kind="stable")
    for k in range(0, len(order), 2048):
        own = order[k:k + 2048]
        places = np.minimum(np.arange(size[own].max()), size[own][:, None] - 1)
        np.maximum.at(score, text[own], read_windows(table.model, table.gates, number[start[own][:, None] + places], size[own]))
    return score


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_DOCS,
                         seed: int = 5) -> Model:
    """Learn from texts whose label holds for some part of them.

    A toxic text's example is the window with the word that speaks most for toxic texts, going
    by the other texts.  Half of the clean examples are the windows that score too high.
    Unless there are texts with words of both kinds the model stays untrained.
    """
    parts = [training_sample(docs, labels.where(F.col(label) == value), label, rows).toArrow() for value in (0, 1)]
    sample = pa.concat_tables(parts).combine_chunks()
    model = new_model()
    memory, random = {k: np.full_like(v, 1e-6) for k, v in model.items()}, np.random.default_rng(seed)
    toxic = sample["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return model
    parts, seen, bounds = [], [], [np.zeros(1, np.int64)]
    for texts in text_slices(sample["text"].combine_chunks()):
        words = split_words(texts.data, texts.offsets)
        found = word_features(texts.data, words.start, words.end)
        text = texts.first + np.repeat(np.arange(texts.last - texts.first), np.diff(words.bounds))
        parts.append([x.astype(np.int32) for x in found])
        seen.append([np.unique(x * len(toxic) + own) for x, own in zip(found, (text, np.repeat(text, found[2])))])
        bounds.append(np.diff(words.bounds))
    word, runs, runs_of = (np.concatenate(x) for x in zip(*parts))
    first_run = np.cumsum(runs_of) - runs_of
    start, size, text = windows_of(np.cumsum(np.concatenate(bounds)))
    (by_word, known_words), (by_run, known_runs) = (
        evidence(np.concatenate(own), toxic, 1 << bits) for own, bits in zip(zip(*seen), (WORD_BITS, CHAR_BITS)))
    known = {"words": known_words, "chars": known_runs}
    worst = np.maximum(by_word[word], np.maximum.reduceat(by_run[runs], first_run))

    def inputs_of(windows: np.ndarray) -> tuple[tuple, np.ndarray]:
        """Features of the words of some windows, and the windows as places among these words."""
        used, back = np.unique(places[windows], return_inverse=True)
        own = word[used], runs[ragged_positions(first_run[used], runs_of[used])], runs_of[used]
        return own, back.reshape(len(windows), -1)

    places = start[:, None] + np.minimum(np.arange(WINDOW), size[:, None] - 1)
    order = np.lexsort((-worst[places].max(axis=1), text))
    best = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
    bad, clean = best[toxic[text[best]]], np.flatnonzero(~toxic[text])
    if not len(bad) or not len(clean):
        return model
    hard = clean
    for step in range(ROUNDS * BATCHES):
        if step and step % BATCHES == 0:
            score = []
            for own in np.array_split(clean, 1 + len(clean) // 2048):
                inputs, index = inputs_of(own)
                gates = word_inputs(model, *inputs) @ model["enter"] + model["bias"][:, None]
                score.append(read_windows(model, gates, index, size[own]))
            score = np.concatenate(score)
            hard = clean[np.argsort(-score)[:max(BATCH, len(clean) // 50)]]
        own = np.concatenate([random.choice(x, n) for x, n in ((bad, BATCH // 2), (clean, BATCH // 4), (hard, BATCH // 4))])
        inputs, index = inputs_of(own)
        learn_windows(model, memory, known, inputs, index, size[own], toxic[text[own]], rate=0.05)
    model["constant"] += np.log(toxic.sum() / len(text)).astype(np.float32)  # batches held half toxic windows
    return model


@lru_cache(maxsize=1)
def _word_gates(model: tuple[tuple[str, tuple[int, ...], bytes], ...]) -> WordGates:
    return WordGates({k: np.frombuffer(raw, np.float32).reshape(shape) for k, shape, raw in model})


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """A score from 0 to 1 for each text of ``docs`` (doc_id, text); null and empty texts score 0."""
    packed = tuple((k, v.shape, v.tobytes()) for k, v in model.items())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_gates(packed)
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield pa.record_batch([batch["doc_id"][part.first:part.last], pa.array(score_slice(table, part.data, part.offsets))],
                                      names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents from a model that never saw the held-out third."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, train_toxicity_model(docs, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
