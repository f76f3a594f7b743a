"""Hard negatives against brute force over vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from shipplan.llm import hard_negatives as mining

ROWS = "vec_id long, embedding array<float>, label string, id string, anchor int, slot int"


def rows_of(spark, vectors):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, label, "x", 1, None) for i, v, label in vectors], ROWS)


def plain(vectors, is_anchor, scale, k, percent):
    rows = {}
    for i, v, label in vectors:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(scale * float(np.float32(x))) for x in v])
            rows[i] = min(rows.get(i, row), row)
    out = set()
    for a in filter(is_anchor, rows):
        label, x = rows[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in rows.items() if i != a and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [(n, i) for n, i, other in scored if other != label and percent * -p <= 100 * -n <= 100 * -p]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(near[:k])}
    return out


def made_up_vectors():
    r = np.random.default_rng(7)
    centres = r.normal(size=(4, 6))
    vectors = [(i, [float(x) for x in centres[i % 4] + r.normal(size=6) * 0.6], "abcd"[i % 4 if i % 5 else (i + 1) % 4]) for i in range(300)]
    # Ties, repeated rows and identifiers, other lengths, and rows that take no part.
    vectors += [(300 + i, vectors[i % 7][1], "ab"[i % 2]) for i in range(60)]
    vectors += [vectors[3], (5, vectors[9][1], "a"), (400, [1.0, 2.0], "a"), (401, [2.0, 2.0], "a"), (402, [1.0, 1.5], "b"), (403, [], "a")]
    return vectors + [(410, None, "a"), (411, vectors[0][1], None), (412, [math.nan] * 6, "a"), (413, [1.0, None, 1.0, 1.0, 1.0, 1.0], "a"),
                      (414, [math.inf] * 6, "b"), (None, vectors[1][1], "a")]


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    vectors = made_up_vectors()
    want = plain(vectors, lambda i: i % 5 == 0, 256, 4, 70)
    assert len(want) > 300
    # Once as a single block, and once in many small ones.
    for values, least, scores in ((1 << 20, 1024, 1 << 22), (300, 40, 50)):
        monkeypatch.setattr(mining, "BLOCK_VALUES", values)
        monkeypatch.setattr(mining, "LEAST_ROWS", least)
        monkeypatch.setattr(mining, "SCORES", scores)
        found = mining.hard_negatives(rows_of(spark, vectors), F.col("vec_id") % 5 == 0, n_positives=4, percent=70, n_negatives=4)
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(want) and set(rows) == want


def test_hard_negatives_of_no_vectors(spark):
    assert mining.hard_negatives(rows_of(spark, []), F.lit(True)).count() == 0
    assert mining.hard_negatives(rows_of(spark, [(1, [1.0], "a")]), F.lit(False)).count() == 0


def test_large_components_are_multiplied_exactly():
    x = np.array([[float(2**31), 1.0]])
    assert mining._products(x, x).tolist() == [[2**62 + 1]]
