"""Spelling variants against a comparison of every pair of made-up words."""

import random
import re
from collections import Counter

import pytest

from parcelworks.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def plain_groups(texts, least_letters=5, least_count=3):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w for t in texts for w in RUN.findall((t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    stems = ["tation", "Ünited", "whéther", "anther", "thinthan", "x" * 60, "ab" * 30, "naïveté", "ÿÿÿÿÿ", "×÷×÷×"]
    words = [s for s in stems for _ in range(30)]
    for _ in range(2500):
        word = rng.choice(stems)
        for _ in range(rng.randint(1, 2)):
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "e", "z", "ß", word[k] * 2]) + word[k + rng.randint(0, 1):]
        words += [word] * rng.choice([1, 2, 3, 4, 9, 20])
    rng.shuffle(words)
    cut = [" ".join(words[k:k + 40]) for k in range(0, len(words), 40)]
    return cut + ["", None, "Ā tationĀtation,tation-tation 1tation2", *["anthre", "anther"] * 4]


@pytest.mark.parametrize("branch_words", [100_000, 7])
def test_groups_match_a_comparison_of_all_pairs(spark, texts, branch_words, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {tuple(r) for r in spelling.group_spellings(docs).collect()}
    want = {*plain_groups(texts)}
    assert len(want) > 500 and got == want


def test_no_words(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    assert spelling.group_spellings(docs).count() == 0
    assert spelling.group_spellings(docs.limit(0)).count() == 0
