"""Neighbour search against brute force."""

import numpy as np

from parcelworks.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, query, count):
    far = sorted((float(np.sqrt(((np.array(v, "f4").astype(float) - np.array(query[1], "f4").astype(float)) ** 2).sum())), k)
                 for k, v, _ in rows if k != query[0])
    return [k for _, k in far[:count]]


def test_recall_and_order(spark):
    points = np.random.default_rng(1).normal(size=(3000, 12))
    rows = [(k, v.tolist(), None) for k, v in enumerate(points)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = [len(set(found[q]) & set(brute_force(rows, rows[q], 10))) for q in range(0, 3000, 100)]
    assert all(len(x) == 10 for x in found.values()) and np.mean(hits) >= 9


def test_odd_vectors_copies_and_ties(spark):
    # Null, zero, broken and repeated vectors, all made up.
    rows = [(k, [1.0, 0.0], None) for k in range(20)] + [(30, [0.0, 1.0], None), (31, None, None), (32, [0.0, 0.0], None),
                                                        (33, [1.0, None], None), (34, [float("nan"), 1.0], None), (35, [1.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id in (0, 19, 30, 32)"), 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (0, 3), (19, 0), (19, 1), (19, 2), (30, 0), (30, 1), (30, 2)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
