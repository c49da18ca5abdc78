"""Spelling variants: words one letter apart, each led to the most frequent of its neighbours.

Words are arranged in a trie whose levels are the counts of successive letter groups.  One
inserted, deleted or replaced letter raises at most one count and lowers at most one, so a
depth-first search follows, beside a word's own counts, one surplus and one deficit.  The
words at the leaves it reaches are then verified letter by letter.

The trie's top levels, a word's length and its first counts, place its branches in
different tasks.  A branch with many words is split, and every search visits all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import LOWER, WordTable, hash_spans, ragged_positions, text_slices
from parcelworks.session import ensure_lineage_dir

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: Letters counted together, a trie level each; all others are in one more group.
LETTER_GROUPS = ["e", "n", "t", "i", "a", "o", "r", "s", "h", "d", "l", "u", "cmw", "gfp", "bvyk"]
#: Levels, after the length, by which branches are placed.
TOP_LEVELS = 2
#: Words of a branch searched within one task.
BRANCH_WORDS = 100_000

_GROUP = np.full(256, len(LETTER_GROUPS), np.int64)
for _number, _letters in enumerate(LETTER_GROUPS):
    _GROUP[[*_letters.encode()]] = _number
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True  # C3 begins the letters U+00C0 to U+00FF

#: What a search may still do: nothing, lower a count, raise one and then lower one, raise one.
DONE, LOWER_ONE, EXCHANGE, RAISE_ONE = range(4)
_AFTER_RAISE = np.array([-1, -1, LOWER_ONE, DONE], np.int8)
_AFTER_LOWER = np.array([-1, DONE, -1, -1], np.int8)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of Latin letters; no run goes over the end of a text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    inside[2:-1] |= data[:-1] == 0xC3
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    both = edges[inside[edges] & inside[edges + 1]]
    begins[both] = ends[both] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


class _Tally(WordTable):
    """How often each distinct word occurred."""

    def forget(self) -> None:
        super().forget()
        self.words, self.counts = [], np.zeros(0, np.int64)

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        self.words.append(pa.array([data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist())], pa.string()))
        self.counts = np.concatenate((self.counts, np.zeros(len(start), np.int64)))

    def add(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        number = self.numbers(data, start, end)
        self.counts += np.bincount(number, minlength=self.size)

    def batches(self) -> Iterator[pa.RecordBatch]:
        at = 0
        for words in self.words:
            yield pa.record_batch([words, pa.array(self.counts[at:at + len(words)])], names=["word", "n"])
            at += len(words)


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Occurrences ``n`` of each word of ``docs`` (text) with enough letters and occurrences.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case.  Every task
    counts its own words first.  Null texts have none.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for part in text_slices(batch["text"]):
                data = LOWER[part.data]
                start, end = letter_runs(data, part.offsets)
                letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                long = letters[end] - letters[start] >= least_letters
                if tally.size + long.sum() > tally.LIMIT:  # a full table would drop its counts
                    yield from tally.batches()
                    tally.forget()
                tally.add(data, start[long], end[long])
        yield from tally.batches()

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


class _Words:
    """Words of one Arrow batch or branch as letters (one byte each), lengths and group counts."""

    #: Words up to this length are compared as rows of one table.
    WIDTH = 40

    def __init__(self, words: pa.Array, n: np.ndarray):
        self.words, self.n = words, n
        raw = np.frombuffer(b"".join(w.encode("latin-1") for w in words.to_pylist()), np.uint8)
        self.length = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.letters, self.start = raw, np.cumsum(self.length) - self.length
        levels = len(LETTER_GROUPS) + 1
        owner = np.repeat(np.arange(len(words)), self.length)
        self.counts = np.bincount(owner * levels + _GROUP[raw], minlength=len(words) * levels).reshape(-1, levels)

    def ends(self, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first and of the last ``width`` letters."""
        stop = self.start + self.length
        return hash_spans(self.letters, self.start, self.start + width), hash_spans(self.letters, stop - width, stop)

    def table(self) -> np.ndarray:
        """The letters of each word up to WIDTH, then zeros."""
        rows = np.zeros((len(self.words), self.WIDTH + 1), np.uint8)
        size = np.minimum(self.length, self.WIDTH)
        rows[np.repeat(np.arange(len(rows)), size), ragged_positions(np.zeros(len(rows), np.int64), size)] = (
            self.letters[ragged_positions(self.start, size)])
        return rows


class CountTrie:
    """A branch's words by the counts of successive letter groups."""

    #: Places in the trie that are searched at a time.
    BLOCK = 1 << 17

    def __init__(self, members: _Words):
        self.members, counts = members, members.counts
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.span = int(counts.max(initial=0)) + 3
        new, node, self.levels = np.arange(len(counts)) == 0, np.zeros(len(counts), np.int64), []
        for level in counts.T:
            new[1:] |= level[1:] != level[:-1]
            at = np.flatnonzero(new)
            self.levels.append(node[at] * self.span + level[at] + 1)
            node = np.cumsum(new) - 1
        self.first = np.append(np.flatnonzero(new), len(counts))
        self.head, self.tail = members.ends(members.length // 2)
        self.table = members.table()

    def leaves(self, counts: np.ndarray, may: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Depth first, the (search, leaf, what it may still do) that each search reaches."""
        stack = [(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), may)]
        while stack:
            level, search, node, may = stack.pop()
            if level == len(self.levels):
                yield search, node, may
                continue
            keys, found = self.levels[level], []
            own = node * self.span + np.minimum(counts[search, level], self.span - 2) + 1
            beyond = counts[search, level] > self.span - 2
            for step, after in ((0, may), (1, _AFTER_RAISE[may]), (-1, _AFTER_LOWER[may])):
                at = np.minimum(np.searchsorted(keys, own + step), len(keys) - 1)
                hit = (keys[at] == own + step) & (after >= 0) & ~beyond
                found.append((search[hit], at[hit], after[hit]))
            search, node, may = map(np.concatenate, zip(*found))
            stack += [(level + 1, search[k:k + self.BLOCK], node[k:k + self.BLOCK], may[k:k + self.BLOCK])
                      for k in range(0, len(search), self.BLOCK)]

    def neighbours(self, searched: _Words, may: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (searched word, member) one letter apart.

        With EXCHANGE a word finds members of its length, each pair from one side only; with
        RAISE_ONE those one letter longer.
        """
        head, tail = searched.ends((searched.length + (may == RAISE_ONE)) // 2)
        rows, pairs = searched.table(), [np.zeros((2, 0), np.int64)]
        for search, leaf, left in self.leaves(searched.counts, may.astype(np.int8)):
            size = self.first[leaf + 1] - self.first[leaf]
            total = np.cumsum(size)
            cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, 8 * self.BLOCK), "right")
            for a, b in zip(cuts, [*cuts[1:], len(size)]):
                a_word = np.repeat(search[a:b], size[a:b])
                member = self.order[ragged_positions(self.first[leaf[a:b]], size[a:b])]
                half = (head[a_word] == self.head[member]) | (tail[a_word] == self.tail[member])
                a_word, member, equal = a_word[half], member[half], np.repeat(left[a:b] == EXCHANGE, size[a:b])[half]
                near = self._one_apart(searched, rows, a_word, member, equal)
                pairs.append(np.stack((a_word[near], member[near])))
        return tuple(np.concatenate(pairs, axis=1))

    def _one_apart(self, searched: _Words, rows: np.ndarray, word: np.ndarray, member: np.ndarray, equal: np.ndarray) -> np.ndarray:
        """Whether two words differ by one letter; those with ``equal`` counts only if the searched word sorts first."""
        near = np.zeros(len(word), bool)
        for k in range(0, len(word), self.BLOCK):
            part = slice(k, k + self.BLOCK)
            a, b = rows[word[part]], self.table[member[part]]
            differ = a != b
            place = differ.argmax(axis=1)
            at = np.arange(len(a)), place
            longer = self.members.length[member[part]] > searched.length[word[part]]
            shifted = (a[:, :-1] != b[:, 1:]) & (np.arange(a.shape[1] - 1) >= place[:, None])
            near[part] = np.where(longer, ~shifted.any(axis=1), (differ.sum(axis=1) == 1) & (~equal[part] | (a[at] < b[at])))
        for k in np.flatnonzero(self.members.length[member] > _Words.WIDTH).tolist():
            a, b = searched.words[int(word[k])].as_py(), self.members.words[int(member[k])].as_py()
            place = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
            near[k] = a != b and a[place + (len(a) == len(b)):] == b[place + 1:] and not (equal[k] and a > b)
        return near


def _branches(length: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A number for each length and top counts; lengths or counts one apart never share it."""
    key = length & 0xFFFFF
    for level in counts.T:
        key = key << 14 | level & 0x3FFF
    return key


def _placed(words: DataFrame) -> DataFrame:
    """Each word in its own branch (``may`` 0), and as a search in every branch with words near it."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _Words(batch["word"], batch["n"].to_numpy())
            top = own.counts[:, :TOP_LEVELS]
            one = np.eye(TOP_LEVELS, dtype=np.int64)
            moves = [(DONE, 0, 0 * one[0]), (EXCHANGE, 0, 0 * one[0]), (RAISE_ONE, 1, 0 * one[0])]
            for k in range(TOP_LEVELS):
                moves += [(EXCHANGE, 0, one[k]), (RAISE_ONE, 1, one[k])]
                moves += [(EXCHANGE, 0, one[k] - one[j]) for j in range(k + 1, TOP_LEVELS)]
            for may, longer, step in moves:
                possible = (top + step >= 0).all(axis=1)
                branch = _branches(own.length + longer, top + step)[possible]
                yield pa.record_batch([pa.array(branch), pa.array(np.full(len(branch), may, np.int32)),
                                       batch["word"].filter(pa.array(possible)), batch["n"].filter(pa.array(possible))],
                                      names=["branch", "may", "word", "n"])

    return words.select("word", "n").mapInArrow(placed, "branch long, may int, word string, n long")


def _best(owner: np.ndarray, near: np.ndarray, own: _Words, other: _Words) -> pa.RecordBatch:
    """For each word of ``owner``: how many are near, and the most frequent of them (of equals the first in order)."""
    order = np.lexsort((near, -other.n[near], owner))
    owner, near = owner[order], near[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return pa.record_batch([own.words.take(pa.array(owner[first])), pa.array(np.diff(first, append=len(owner))),
                            pa.array(other.n[near[first]]), other.words.take(pa.array(near[first]))],
                           names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) with a word one letter apart: their number and the most frequent of them."""
    placed = _placed(words)
    large = (placed.where(f"may = {DONE}").groupBy("branch").count().where(F.col("count") > BRANCH_WORDS)
             .select("branch", F.ceil(F.col("count") / BRANCH_WORDS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    split = placed.join(F.broadcast(large), "branch", "left").select(  # one row for every BRANCH_WORDS words at most
        "branch", "may", "word", "n",
        F.explode(F.when(F.col("may") == DONE, F.array(F.pmod(F.xxhash64("word"), parts))).otherwise(F.sequence(F.lit(0), parts - 1))).alias("part"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, place = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("branch", "part")] + [batch["may"].to_numpy() != DONE])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                run, (branch, part, searching) = batch.slice(a, b - a), keys[:, a].tolist() if b > a else (None,) * 3
                if (branch, part) != place:
                    trie, held, place = None, [], (branch, part)
                if not searching:
                    held.append(run)
                    continue
                if not held:
                    continue
                if trie is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    trie = CountTrie(_Words(table["word"].chunk(0), table["n"].to_numpy()))
                own = _Words(run["word"], run["n"].to_numpy())
                word, member = trie.neighbours(own, run["may"].to_numpy())
                if len(word):
                    yield _best(word, member, own, trie.members)
                    yield _best(member, word, trie.members, own)

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (split.repartition(tasks, "branch", "part").sortWithinPartitions("branch", "part", F.col("may") != DONE, "word")
            .mapInArrow(found, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.col1")).alias("form_n"), "best.form"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to.

    Every round lets all words skip to where their form leads.  Counts double at least from
    word to form, so there are few rounds.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def group_spellings(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each frequent word of ``docs`` (text) with its form and root.

    A word's ``form`` is the most frequent word one letter apart (of equals the first in
    code-point order) if that is at least twice as frequent, else null.  ``root`` is where
    the forms end, the word itself if it has none.
    """
    ensure_lineage_dir(docs.sparkSession)
    words = count_words(docs, least_letters, least_count).checkpoint()
    known = words.join(near_words(words), "word", "left").withColumn("led", F.coalesce(F.col("form_n") >= 2 * F.col("n"), F.lit(False))).checkpoint()
    roots = follow_forms(known.where("led"))
    return known.join(roots, "word", "left").select(
        "word", F.when(F.col("led"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("led"), F.col("form_n")).alias("form_n"))
