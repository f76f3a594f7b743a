"""Duplicate removal against brute force over small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipplan.llm import near_dedup, repeated_passages
from shipplan.llm.components import connected_components
from shipplan.llm.exact_dedup import KEY, exact_duplicates, merge_runs
from shipplan.llm.near_dedup import near_duplicates, similarity_sketch
from shipplan.llm.repeated_passages import SuffixLevels, _PLACE, remove_repeats
from shipplan.llm.vector_dedup import near_duplicate_vectors

DOCS = "doc_id long, text string, run string, digest string, component_id long"


def docs_of(spark, texts):
    """Documents numbered from 0, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None, 5) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact, near and partial copies and odd rows."""
    r = random.Random(4)
    words = ["".join(r.choices("abcdeé", k=r.randint(2, 6))) for _ in range(400)]
    base = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(40)]
    out = base + base[:10] + [None, "", "", " \n", "one", "ONE", "ab " * 200, "ab " * 120, "z" * 400]
    for text in base[:25]:
        for edits in (1, 4, 9):
            changed = text.split()
            for _ in range(min(edits, len(changed))):
                changed[r.randrange(len(changed))] = r.choice(words)
            out.append(" ".join(changed))
    return out + [base[3] * 2 + " " + base[4], base[4][40:] + base[5]]


def test_exact_duplicates(spark, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    # With few documents to a node, runs merge in one, five and two rounds.
    for keep, pick, sizes in (("largest", max, {}), ("smallest", min, {"fan_in": 2, "run_rows": 5}), ("largest", max, {"fan_in": 7, "run_rows": 4})):
        rows = exact_duplicates(docs_of(spark, texts).repartition(7), keep=keep, **sizes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = texts[r.doc_id] or ""
            group = groups[text]
            assert (r.keep_id, r.group_size, r.kept) == (pick(group), len(group), r.doc_id == pick(group))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_merged_runs_stay_sorted():
    r = random.Random(5)
    entries = [(bytes([r.randrange(3)]) * 39 + bytes([r.randrange(4)]), r.randrange(100)) for _ in range(60)]
    runs = [merge_runs(np.array([k], KEY), np.array([b]), np.array([1])) for k, b in entries]
    while len(runs) > 1:
        runs = [merge_runs(*(np.concatenate(c) for c in zip(*runs[i : i + 4]))) for i in range(0, len(runs), 4)]
        assert all((keys[1:] > keys[:-1]).all() for keys, _, _ in runs)
    keys, best, sizes = runs[0]
    copies = {}
    for key, b in entries:
        copies.setdefault(np.array([key], KEY)[0], []).append(b)
    assert {k: (b, n) for k, b, n in zip(keys, best, sizes)} == {k: (max(c), len(c)) for k, c in copies.items()}


def test_exact_duplicates_with_null_and_repeated_identifiers(spark):
    rows = [(None, "a"), (3, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "c"), (None, None)]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 0, 2, True), (0, 0, 2, True), (0, 3, 2, False), (3, 3, 2, True), (5, 5, 2, True), (5, 5, 2, True)
    ]


def test_near_duplicates(spark, texts, monkeypatch):
    # With a small bucket size, buckets are compared in slices.
    for width, bucket in ((2, 3), (5, near_dedup.BUCKET)):
        monkeypatch.setattr(near_dedup, "BUCKET", bucket)
        sets = []
        for text in texts:
            w = (text or "").lower().split()
            n = min(width, len(w))
            sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set())
        parent = list(range(len(texts)))
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    low, high = sorted((parent[i], parent[j]))
                    parent = [low if p == high else p for p in parent]
        rows = near_duplicates(docs_of(spark, texts), width=width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            i: (len(s), parent[i], parent[i] == i) for i, s in enumerate(sets)
        }


def test_sketches_estimate_similarity():
    r = np.random.default_rng(1)
    pool = r.integers(1, 2**63, 3000, np.uint64)
    for shared in (0, 300, 800):
        a, b = pool[:1000], np.concatenate([pool[:shared], pool[1000 : 2000 - shared]])
        same = (similarity_sketch(a) == similarity_sketch(b)).mean()
        assert abs(same - shared / (2000 - shared)) < 0.15
    assert len(set(similarity_sketch(pool[:1]).tolist())) > 1


def expected_cut(texts, length):
    seen, out = set(), []
    for text in texts:
        data, runs = (text or "").encode(), []
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                if runs and runs[-1][1] >= at:
                    runs[-1][1] = at + length
                else:
                    runs.append([at, at + length])
            seen.add(data[at : at + length])
        edges = [0, *(e for run in runs for e in run), len(data)]
        out.append((len(data), len(runs), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    return out


def test_repeated_passages(spark, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5000)
    for length in (40, 100):
        rows = remove_repeats(docs_of(spark, texts), length=length).orderBy("doc_id").collect()
        assert [(r.n_bytes, r.n_spans, bytes(r.kept)) for r in rows] == expected_cut(texts, length)
        assert all(r.n_removed == r.n_bytes - len(r.kept) for r in rows)


def test_suffix_levels_return_all_but_the_first():
    r = random.Random(2)
    index, places, returned = SuffixLevels(), [], []
    for _ in range(40):
        batch = [(r.randrange(50), r.randrange(10**6), r.randrange(100)) for _ in range(r.randint(1, 30))]
        places += batch
        own = np.array([(d, a, 0) for _, d, a in batch], _PLACE)
        returned += [(int(p["doc"]), int(p["at"])) for p in index.add(np.array([m for m, _, _ in batch], np.uint64), own)]
    first = {m: min((d, a) for k, d, a in places if k == m) for m, _, _ in places}
    assert sorted(returned) == sorted((d, a) for m, d, a in places if (d, a) != first[m])
    assert len(index.levels) < 8


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7), (101, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_near_duplicate_vectors(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(60, 16))
    rows = [(v + r.normal(size=16) * s).tolist() for v in base for s in (0.0, 0.0, 0.1, 0.3)]
    data = [(i, v, i % 2) for i, v in enumerate(rows)]
    data += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] * 16, 1), (1004, rows[0], None),
             (1005, [], 1), (1006, rows[1][:8], 1), (1007, [x * 1e-30 for x in rows[1]], 1)]
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, label in data if i < 1000 or i == 1007}
    label = {i: k for i, _, k in data}
    near = {i: {j for j in sound if j != i and label[i] == label[j] and sound[i] @ sound[j] >= 0.93} for i in sound}
    got = near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(data)
    for row in got:
        reached, todo = {row.vec_id}, [row.vec_id]
        while todo:
            todo += (new := near.get(todo.pop(), set()) - reached)
            reached |= new
        assert (row.n_links, row.component_id) == (len(near.get(row.vec_id, ())), min(reached))


def test_links_of_a_dense_group_over_many_lists(spark):
    # One group of different vectors, in more lists than a slice holds, and others far from it.
    r = np.random.default_rng(8)
    x = np.concatenate([r.normal(size=16) + r.normal(size=(4600, 16)) * 0.2, r.normal(size=(20, 16))])
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = (x @ x.T >= 0.93).sum(1) - 1
    data = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {row.vec_id: row for row in near_duplicate_vectors(data).collect()}
    assert [got[i].n_links for i in range(len(x))] == want.tolist() and want.max() > 3000
    assert all(got[i].component_id == 0 for i in np.flatnonzero(x @ x[0] >= 0.93))


def test_empty_tables(spark):
    empty = docs_of(spark, ["x"]).where("false")
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == remove_repeats(empty).count() == 0
    vectors = empty.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(1).alias("label"))
    assert near_duplicate_vectors(vectors).count() == 0
