"""How likely each text is under a language model, beside its likelihood by word counts.

The word model counts every word of all training texts.  The second model is one layer
of causal self-attention over subword ids: it predicts the class of the next id, and ids
within a class follow their frequency.  Long texts are read in overlapping windows; each
id is scored once, with the ids before it as context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import (LOWER, HashIndex, hash_spans, ragged_positions, row_sums, run_sums, split_words,
                                       text_slices)
from parcelworks.llm.tokens import read_tokenizer, word_ids
from parcelworks.session import ensure_lineage_dir

#: Ids scored in a window, and ids before them that are context only.
SCORED, CONTEXT = 24, 8
WIDTH, CLASSES = 16, 32
#: Length of the random codes that describe what stands around an id.
CODE = 24
#: Texts, and batches of their windows, for the first weights; from these all texts are learned from.
FIRST_DOCS, STEPS, BATCH = 1_500, 500, 128
#: Bytes of text that a task learns from at a time, and the steps in a weight of one when weights are added up.
TRAINING_BYTES, PRECISION = 1 << 19, 1 << 16
#: Most words whose counts travel to every task; the texts' other words are joined with theirs.
FREQUENT_WORDS = 1 << 19
#: Stands for the end of a text among word hashes, and among subword ids.
END_WORD, END_ID = 0, 2

Model = dict[str, np.ndarray]


def framed(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ids between two end ids, and the new bounds."""
    edges = bounds + 2 * np.arange(len(bounds))
    out = np.full(len(ids) + 2 * (len(bounds) - 1), END_ID, np.int64)
    out[ragged_positions(edges[:-1] + 1, np.diff(bounds))] = ids
    return out, edges


def windows_of(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the ids that predict and of those they may look at, by window, and the window's text.

    The last array tells which predictions count: those before the text's last id.
    """
    count = -(-(np.diff(edges) - 1) // SCORED)
    text = np.repeat(np.arange(len(count)), count)
    start = edges[text] + SCORED * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    asks = start[:, None] + np.arange(SCORED)
    sees = start[:, None] + np.arange(-CONTEXT, SCORED)
    last = edges[text + 1][:, None] - 1
    return np.minimum(asks, last), np.clip(sees, edges[text][:, None], last), text, asks < last


_CAUSAL = np.where(np.arange(-CONTEXT, SCORED) > np.arange(SCORED)[:, None], np.float32(-1e9), np.float32(0))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares of the last axis, in place.  One shift for the whole array keeps its exponentials finite."""
    x -= max(np.float32(0), x.max() - np.float32(80))
    np.exp(x, out=x)
    x *= (1 / (x @ np.ones(x.shape[-1], np.float32) + np.float32(1e-30)))[..., None]
    return x


def score_ids(model: Model, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The log10 probability of each text, its end included.

    Sums of exponentials come out of the matrix products, through a column of ones, and a
    constant shift that cancels out keeps them finite.
    """
    ids, edges = framed(ids, bounds)
    asks, sees, text, counts = windows_of(edges)
    total = np.zeros(len(text))
    asked, key, value, own = (model["embedding"] @ model[k] for k in ("ask", "key", "value", "own"))
    shift = max(0, np.linalg.norm(asked, axis=1).max() * np.linalg.norm(key, axis=1).max() + model["nearness"].max() - 80)
    nearness = model["nearness"] + _CAUSAL - np.float32(shift)
    value = np.concatenate((value, np.ones((len(value), 1), np.float32)), axis=1)
    following = ids[np.minimum(np.arange(len(ids)) + 1, len(ids) - 1)]
    group, within = model["class_of"][following], model["within"][following]
    for k in range(0, len(text), 128):
        at = asks[k:k + 128]
        now, seen = ids[at], ids[sees[k:k + 128]]
        match = asked.take(now, axis=0) @ key.take(seen, axis=0).transpose(0, 2, 1)
        match += nearness
        match[at[:, 0] == edges[text[k:k + 128]], :, :CONTEXT] = -1e9
        np.exp(match, out=match)
        state = match @ value.take(seen, axis=0)
        state = state[..., :-1] / state[..., -1:]
        state += own.take(now, axis=0)
        np.tanh(state, out=state)
        logits = state.reshape(-1, WIDTH) @ model["out"]
        logits += model["bias"]
        right = logits[np.arange(len(logits)), group[at.ravel()]]
        np.exp(logits, out=logits)
        chance = right - np.log(logits @ np.ones(CLASSES, np.float32)) + within[at.ravel()]
        total[k:k + 128] = (chance.reshape(at.shape) * counts[k:k + 128]).sum(axis=1)
    return np.bincount(text, total, len(bounds) - 1) / math.log(10)


def id_codes(size: int, seed: int = 2) -> np.ndarray:
    """Random directions that stand for the ids; whole numbers, so that their sums are exact."""
    return np.rint(32 * np.random.default_rng(seed).normal(size=(size, CODE))).clip(-127, 127).astype(np.int8)


def add_neighbours(total: np.ndarray, ids: np.ndarray, code: np.ndarray) -> None:
    """Add to each id's row of ``total`` how often it occurs, and the codes of the ids after and before it."""
    total[:, 0] += np.bincount(ids, minlength=len(total))
    for column, own, near in ((1, ids[:-1], ids[1:]), (1 + CODE, ids[1:], ids[:-1])):
        order = np.argsort(own.astype(np.min_scalar_type(len(total))), kind="stable")
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        total[own[order][first], column:column + CODE] += np.add.reduceat(code.take(near[order], axis=0), first, axis=0, dtype=np.int32)


def token_classes(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group ids by what stands around them; also each id's log share of its class, never nothing."""
    counts, around, size = total[:, 0], total[:, 1:].astype(np.float32), len(total)
    if not counts.any():
        return np.arange(size) % CLASSES, np.full(size, -math.log(size / CLASSES), np.float32)
    around /= np.maximum(np.linalg.norm(around, axis=1, keepdims=True), 1e-6)
    common = np.argsort(-counts, kind="stable")[:4096]
    centre = around[common[:CLASSES]]
    for _ in range(8):
        own = np.argmax(around[common] @ centre.T, axis=1)
        centre = row_sums(own, around[common], CLASSES)
        centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-6)
    group = np.argmax(around @ centre.T, axis=1)
    mass = np.bincount(group, counts + 0.1, CLASSES)
    return group, np.log((counts + 0.1) / mass[group]).astype(np.float32)


def new_weights(size: int, seed: int = 4) -> tuple[Model, Model]:
    """Random weights, and the squared slopes they have seen."""
    random = np.random.default_rng(seed)
    shapes = {"embedding": (size, WIDTH), **{k: (WIDTH, WIDTH) for k in ("ask", "key", "value", "own")},
              "nearness": (SCORED, CONTEXT + SCORED), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
    model = {k: (random.normal(size=s) * 0.25).astype(np.float32) for k, s in shapes.items()}
    return model, {k: np.full_like(v, 1e-6) for k, v in model.items()}


def fit_windows(model: Model, memory: Model, group: np.ndarray, ids: np.ndarray, bounds: np.ndarray,
                random: np.random.Generator, steps: int | None = None, rate: float = 0.05) -> Iterator[np.ndarray]:
    """Improve the weights in place, batch by batch; yields the ids whose embeddings a batch changed.

    Every window of the texts is used once, in random order, or ``steps`` random batches are.
    """
    ids, edges = framed(ids, bounds)
    asks, sees, text, counts = windows_of(edges)
    small = np.min_scalar_type(len(group))  # 16 bits are sorted faster

    def flat(a: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1])

    shuffled = random.permutation(len(text)) if steps is None else random.integers(len(text), size=steps * BATCH) if len(text) else text
    for k in range(0, len(shuffled), BATCH):
        chosen = shuffled[k:k + BATCH]
        at, held = asks[chosen], counts[chosen]
        seen, following = ids[sees[chosen]], group[ids[np.minimum(at + 1, len(ids) - 1)]]
        # What asks is also seen, after the context.
        z = model["embedding"].take(seen, axis=0)  # much faster than indexing
        x = np.ascontiguousarray(z[:, CONTEXT:])
        asked, key, value = x @ model["ask"], z @ model["key"], z @ model["value"]
        weight = asked @ key.transpose(0, 2, 1)
        weight += model["nearness"] + _CAUSAL
        weight[at[:, 0] == edges[text[chosen]], :, :CONTEXT] = -1e9  # no earlier context
        _softmax(weight)
        state = weight @ value
        state += x @ model["own"]
        np.tanh(state, out=state)
        wrong = flat(state) @ model["out"]
        wrong += model["bias"]
        _softmax(wrong)
        wrong[np.arange(len(wrong)), following.ravel()] -= 1
        wrong *= (held / np.float32(held.sum())).astype(np.float32).reshape(-1, 1)
        back = (wrong @ model["out"].T).reshape(state.shape)
        back *= 1 - state ** 2
        to_match = back @ value.transpose(0, 2, 1)
        to_match -= np.einsum("bij,bij->bi", weight, to_match)[..., None]
        to_match *= weight
        to_asked, to_key = to_match @ key, to_match.transpose(0, 2, 1) @ asked
        to_value = weight.transpose(0, 2, 1) @ back
        to_x, to_z = (flat(np.concatenate(pair, axis=2)) for pair in ((to_asked, back), (to_key, to_value)))
        (ask, own), (key, value) = (np.split(flat(a).T @ b, 2, axis=1) for a, b in ((x, to_x), (z, to_z)))
        slope = {"out": flat(state).T @ wrong, "bias": np.ones(len(wrong), np.float32) @ wrong, "nearness": to_match.sum(axis=0),
                 "ask": ask, "own": own, "key": key, "value": value}
        to_z = (to_z @ np.concatenate((model["key"], model["value"]), axis=1).T).reshape(z.shape)
        to_z[:, CONTEXT:] += (to_x @ np.concatenate((model["ask"], model["own"]), axis=1).T).reshape(x.shape)
        places = seen.ravel().astype(small)
        order = np.argsort(places, kind="stable")
        places = places.take(order)
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
        used = places[first].astype(np.int64)
        own = np.add.reduceat(flat(to_z).take(order, axis=0), first, axis=0)
        past = memory["embedding"].take(used, axis=0) + own ** 2
        memory["embedding"][used] = past
        model["embedding"][used] = model["embedding"].take(used, axis=0) - rate * own / np.sqrt(past)
        for name, own in slope.items():
            memory[name] += own ** 2
            model[name] -= rate * own / np.sqrt(memory[name])
        yield used


def is_training(doc_id: str = "doc_id") -> Column:
    """Six documents in seven, chosen by checksum of their ids."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 != 2


def count_words(docs: DataFrame) -> DataFrame:
    """How often each lower-cased word (by hash) and the end of a text occur in all of ``docs``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = split_words(part.data, part.offsets)
                word, count = np.unique(hash_spans(LOWER[part.data], words.start, words.end), return_counts=True)
                yield pa.record_batch([pa.array(np.append(word.view(np.int64), END_WORD)),
                                       pa.array(np.append(count, len(part.offsets) - 1))], names=["word", "count"])

    return docs.select("text").mapInArrow(counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _summed(docs: DataFrame, tokenizer: str, width: int,
            work: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Places and rows of ``width`` whole numbers that ``work`` makes of each task's ids, added up by place."""
    names = [f"n{k}" for k in range(width)]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        place, rows = work(table.encode(part.data, part.offsets) for batch in batches for part in text_slices(batch["text"], TRAINING_BYTES))
        yield pa.record_batch([pa.array(place), *(pa.array(np.ascontiguousarray(c)) for c in rows.T)], names=["place", *names])

    found = (docs.select("text").mapInArrow(added, ", ".join(f"{n} long" for n in ["place", *names]))
             .groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    return found["place"].to_numpy(), np.stack([found[n].to_numpy() for n in names], axis=1)


def count_neighbours(docs: DataFrame, tokenizer: str) -> np.ndarray:
    """For each subword id, its count and the codes around it, over all of ``docs``."""
    size = word_ids(tokenizer).vocabulary

    def counted(texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        total, code = np.zeros((size, 1 + 2 * CODE), np.int64), id_codes(size)
        for ids, bounds in texts:
            add_neighbours(total, framed(ids, bounds)[0], code)
        used = np.flatnonzero(total[:, 0])
        return used, total[used]

    total = np.zeros((size, 1 + 2 * CODE), np.int64)
    place, rows = _summed(docs, tokenizer, 1 + 2 * CODE, counted)
    total[place] = rows
    return total


def _first_weights(docs: DataFrame, tokenizer: str, group: np.ndarray) -> tuple[Model, Model]:
    """Weights from which every task sets out, fitted on a few texts so that the tasks' results can be averaged."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id").orderBy("doc_id", "text").toArrow()["text"]
    table, ids, sizes = word_ids(tokenizer), [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for chunk in texts.chunks:
        for part in text_slices(chunk):
            own, bounds = table.encode(part.data, part.offsets)
            ids.append(own)
            sizes.append(np.diff(bounds))
    model, memory = new_weights(table.vocabulary)
    for _ in fit_windows(model, memory, group, np.concatenate(ids), np.cumsum(np.concatenate(sizes)), np.random.default_rng(5), STEPS):
        pass
    return model, memory


def attention_model(docs: DataFrame, tokenizer: str) -> Model:
    """The attention model fitted on all of ``docs``.

    Each task reads all its texts once and improves its own copy of the weights; the copies are
    averaged, an id's embedding over the batches that held the id.  Scores therefore vary a
    little with how the texts are dealt over tasks.
    """
    group, within = token_classes(count_neighbours(docs, tokenizer))
    first, memory = _first_weights(docs, tokenizer, group)
    size = len(group)

    def fitted(texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        model, seen = ({k: v.copy() for k, v in part.items()} for part in (first, memory))
        random, uses, steps = np.random.default_rng(6), np.zeros(size, np.int64), 0
        for ids, bounds in texts:
            for used in fit_windows(model, seen, group, ids, bounds, random):
                uses[used] += 1
                steps += 1
        rows = np.concatenate([v.ravel() for v in model.values()]).reshape(-1, WIDTH)
        uses = np.concatenate((uses, np.full(len(rows) - size, steps)))
        place = np.flatnonzero(uses)
        share = uses[place, None]
        return place, np.concatenate((share, np.rint(rows[place] * (share * float(PRECISION))).astype(np.int64)), axis=1)

    place, rows = _summed(docs, tokenizer, 1 + WIDTH, fitted)
    weights = np.concatenate([v.ravel() for v in first.values()]).reshape(-1, WIDTH)
    weights[place] = rows[:, 1:] / (rows[:, :1] * float(PRECISION))
    ends = np.cumsum([v.size for v in first.values()])[:-1]
    model = {k: part.reshape(v.shape) for (k, v), part in zip(first.items(), np.split(weights.ravel(), ends))}
    return {**model, "class_of": group.astype(np.int16), "within": within}


def score_texts(docs: DataFrame, training: DataFrame, tokenizer: str) -> DataFrame:
    """Likelihood of each text of ``docs`` (doc_id, text) after learning from ``training``.

    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over a text's lower-cased words and its
    end, where c is the word's count, N that of all words and V the number of different words in
    training.  ``score`` is the attention model's log10 probability of the text.  Null texts count as
    empty, repeated rows are scored each, and an empty training table leaves every count at 0.
    """
    ensure_lineage_dir(docs.sparkSession)
    counts = count_words(training).checkpoint()
    model = attention_model(training, tokenizer)
    level = F.floor(F.log2("count")).alias("level")
    levels = {r["level"]: r for r in counts.groupBy(level).agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).collect()}
    tokens, words = (sum(r[k] for r in levels.values()) for k in ("tokens", "words"))
    least = max(levels, default=0) + 1
    while least and sum(r["words"] for k, r in levels.items() if k >= least - 1) <= FREQUENT_WORDS:
        least -= 1
    frequent = counts.where((F.col("count") >= 1 << least) & (F.col("word") != END_WORD)).toArrow()
    common, common_counts = (frequent[c].to_numpy() for c in ("word", "count"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, table, row = HashIndex(), word_ids(tokenizer), TaskContext.get().partitionId() << 40
        index.add(common.view(np.uint64), np.arange(len(common), dtype=np.int32))
        logs = np.append(np.log10(common_counts + 1.0), 0.0)
        for batch in batches:
            for part in text_slices(batch["text"]):
                words = split_words(part.data, part.offsets)
                word = hash_spans(LOWER[part.data], words.start, words.end)
                number = index.find(word)
                rare = np.concatenate(([0], np.cumsum(number < 0)))[words.bounds]
                count = len(part.offsets) - 1
                yield pa.record_batch([
                    pa.array(np.arange(row, row + count)), batch["doc_id"][part.first:part.last],
                    pa.array(np.diff(words.bounds) + 1), pa.array(np.diff(words.bounds) - np.diff(rare)),
                    pa.array(run_sums(logs[number], words.bounds)),
                    pa.array(score_ids(model, *table.encode(part.data, part.offsets))),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[number < 0].view(np.int64)))],
                    names=["row", "doc_id", "n_tokens", "n_common", "common_logs", "score", "rare"])
                row += count

    texts = docs.select("doc_id", "text").mapInArrow(
        scored, "row long, doc_id long, n_tokens long, n_common long, common_logs double, score double, rare array<long>").checkpoint()
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs")))
    ends = counts.where(F.col("word") == END_WORD).agg(F.sum("count")).first()[0] or 0
    return (texts.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(ends + 1)
                     - F.col("n_tokens") * math.log10(tokens + words + 1)).alias("base_score"), "score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihoods of all documents after learning from six in seven of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = score_texts(docs, docs.where(is_training()), read_tokenizer("word_bpe_49k.json"))
    return found.select("doc_id", (~is_training()).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
