"""The filter audit against a plain recount over small made-up texts."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from parcelworks.llm import filter_audit

WORD = re.compile(r"[^ \t-\r]+")


def plain_failures(rows):
    """The filters that each row (doc_id, text) fails."""
    for doc_id, text in rows:
        text, words = text or "", WORD.findall(text or "")
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in rows)
        yield {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": copy}.items() if fails}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["", None, " ", "é" * 9 + "A", "é" * 10 + "B", "a\x85b\xa0c | d"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") + str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(rng.randint(80, 130))]
        texts.append(" \n".join(w.upper() if rng.random() < 0.1 else w for w in words) + rng.choice(["", "", "$"]))
    made = [(k, rng.choice(texts), rng.choice(["en", "de", "", None])) for k in range(-40, 200)]
    return made + [(3, made[43][1], "en"), (None, texts[0], "en"), (None, texts[9], None)]


def test_every_order_matches_a_recount(spark, rows):
    labels = {k: (k % 3 == 0, k % 5 == 0) for k in range(-40, 150)}
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, mask int, quality int")
    label_rows = [(k, int(q), int(t)) for k, (q, t) in labels.items()] + [(4, None, None), (None, 1, 1), (9, 1, 0)]
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in
           filter_audit.audit_filters(docs, spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")).collect()}
    failures = [*plain_failures([r[:2] for r in rows])]
    want, removals = {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [(f, *labels.get(r[0], (False, False))) for f, r in zip(failures, rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                lost = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                failing = sum(name in f for f, _, _ in own)
                want[part, order, step] = [len(left), len(lost), failing - len(lost), sum(f == {name} for f, _, _ in own),
                                           sum(x[1] for x in lost), sum(x[2] for x in lost)]
                removals[part, name] = removals.get((part, name), 0) + len(lost)
    assert got == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_a_text_with_a_copy_is_never_cleared(spark):
    numbers = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 2000)
    digests = np.concatenate((numbers, numbers[:300]))
    for bits in (8, 14):  # an overfull sketch and a fitting one
        sketch = filter_audit.shared_counters(spark.createDataFrame([(int(d),) for d in digests], "digest long"), bits)
        repeats = filter_audit.may_repeat(numbers, sketch, bits)
        assert repeats[:300].all()
    assert repeats[300:].mean() < 0.1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
