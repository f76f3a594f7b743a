"""Near-duplicate vectors by product quantisation.

Vectors go to the inverted list of their nearest coarse centroid, and what is left of them
after subtracting it is stored as one code per subspace. A vector is compared with every list
that can hold a partner, judged by the list's radius and by the plane halfway between the two
centroids. Looking up the products of its parts with all codes gives its product with every
member at the cost of a few additions. As each member keeps the length of its quantisation
error, a bound tells which members can reach the threshold, and only those are checked by
their exact cosine. Neither the lists nor the codes lose a link.

A dense group has links with the square of its size. So tasks add up how many links each
vector has and return only as many links as hold the vectors they join together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipplan.llm.components import connected_components
from shipplan.llm.tables import written

#: The index is fitted on about this many vectors, whatever the size of the table.
SAMPLE = 20_000
#: Vectors per inverted list, as planned, and the most lists.
LIST_SIZE, MOST_LISTS = 256, 4096
#: Subspaces and codes per subspace.
SUBSPACES, CODES = 8, 64
#: Vectors of a slice; two slices meet at once. Slices hold several short lists or a part of a long one.
PART = 4096


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(5).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = _nearest(x, centres, 1)[:, 0]
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        n = np.bincount(near, minlength=len(centres))
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest centres of each row, nearest first."""
    out = []
    for block in np.array_split(x, max(1, len(x) // 2048)):
        far = (centres**2).sum(1) - 2 * block @ centres.T
        some = np.argpartition(far, min(k, len(centres)) - 1)[:, :k]
        out.append(np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1), 1))
    return np.concatenate(out)


@dataclass
class VectorIndex:
    """Coarse centroids and, per subspace, the codes of what is left; for unit vectors of one length."""

    centres: np.ndarray
    cuts: list[slice]
    books: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, n_vectors: int) -> VectorIndex:
        centres = _k_means(x, max(1, min(n_vectors // LIST_SIZE, MOST_LISTS, len(x) // 8)))
        # Lists near each other get numbers near each other, so a slice holds neighbours.
        centres = centres[_nearest(centres, _k_means(centres, math.isqrt(len(centres))), 1)[:, 0].argsort(kind="stable")]
        rest = x - centres[_nearest(x, centres, 1)[:, 0]]
        edges = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
        cuts = [slice(a, b) for a, b in zip(edges, edges[1:])]
        return cls(centres, cuts, [_k_means(rest[:, c], min(CODES, len(x))) for c in cuts])

    def reachable(self, x: np.ndarray, own: np.ndarray, radii: np.ndarray, reach: float) -> np.ndarray:
        """For each vector of the lists ``own``, which lists can hold a vector at most ``reach`` away."""
        norms = (self.centres**2).sum(1)
        square = np.maximum((x**2).sum(1)[:, None] - 2 * x @ self.centres.T + norms, 0)
        gaps = np.sqrt(np.maximum(norms[own][:, None] - 2 * self.centres[own] @ self.centres.T + norms, 0)) + 1e-6
        # Members of a list are nearer to its centroid than to that of ``own``.
        beyond = square - square[np.arange(len(x)), own][:, None] > 2 * reach * gaps + 1e-9
        return (np.sqrt(square) <= reach + radii + 1e-6) & ~beyond

    def encode(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of members of ``lists`` and the lengths of their quantisation errors."""
        rest = x - self.centres[lists]
        codes = np.stack([_nearest(rest[:, c], b, 1)[:, 0] for c, b in zip(self.cuts, self.books)], 1)
        kept = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        return codes, np.sqrt(((rest - kept) ** 2).sum(1))

    def products(self, x: np.ndarray, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Products of queries with the quantised members of ``lists``, by table look-up."""
        total = (x @ self.centres.T)[:, lists]
        for i, (c, b) in enumerate(zip(self.cuts, self.books)):
            total += (x[:, c] @ b.T)[:, codes[:, i]]
        return total


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps very large and very small vectors finite.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def _by_dim(find, name: str, kind: pa.DataType):
    """Adds the column ``name``, worked out by ``find(dim, batch, unit vectors)`` for vectors of one length at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["dim"].to_numpy()
            for dim in np.unique(sizes):
                own = batch.filter(pa.array(sizes == dim))
                for at in range(0, len(own), 1024):
                    part = own.slice(at, 1024)
                    found = pa.array(find(int(dim), part, _unit(_matrix(part["vector"]))), kind)
                    yield pa.record_batch([*part.columns, found], names=[*part.schema.names, name])

    return run


def _assign(indexes: dict[int, VectorIndex]):
    """The list of each vector."""
    def find(dim: int, batch: pa.RecordBatch, x: np.ndarray) -> np.ndarray:
        return _nearest(x, indexes[dim].centres, 1)[:, 0] if dim in indexes else np.zeros(len(x), int)

    return _by_dim(find, "list", pa.int32())


def _distance(indexes: dict[int, VectorIndex]):
    """How far each vector is from the centroid of its list."""
    def find(dim: int, batch: pa.RecordBatch, x: np.ndarray) -> np.ndarray:
        return np.sqrt(((x - indexes[dim].centres[batch["list"].to_numpy()]) ** 2).sum(1)) if dim in indexes else np.zeros(len(x))

    return _by_dim(find, "far", pa.float64())


def _reach(indexes: dict[int, VectorIndex], radii: dict[int, np.ndarray], threshold: float):
    """A text with one character per list: 1 where it can hold a partner of the vector, else 0."""
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))

    def find(dim: int, batch: pa.RecordBatch, x: np.ndarray) -> list[str]:
        if dim not in indexes:
            return ["1"] * len(x)
        can = indexes[dim].reachable(x, batch["list"].to_numpy(), radii[dim], reach)
        return [row.tobytes().decode() for row in can.astype(np.uint8) + np.uint8(ord("0"))]

    return _by_dim(find, "reach", pa.string())


def _compare(indexes: dict[int, VectorIndex], threshold: float):
    """What the vectors of two slices, or of one, have in common.

    Rows ``a, b`` are links that hold together what the slices join; rows ``a, m`` say how many
    vectors are linked with ``a`` here, each class of equal vectors counting in full.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("m", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        dim, low, high = (table[c][0].as_py() for c in ("dim", "low", "high"))
        ids, n, lists, x = table["id"].to_numpy(), table["n"].to_numpy(), table["list"].to_numpy(), _unit(_matrix(table["vector"]))
        asked, own = (np.flatnonzero(table["slice"].to_numpy() == s) for s in (low, high))
        m, group, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        if len(own) and len(asked):
            index = indexes.get(dim)
            codes, error = index.encode(x[own], lists[own]) if index else (None, None)
            for at in range(0, len(asked), 256):
                rows = asked[at : at + 256]
                if index:
                    near = index.products(x[rows], lists[own], codes) + error >= threshold - 1e-9
                else:
                    near = np.ones((len(rows), len(own)), bool)
                if low == high:
                    near &= rows[:, None] < own
                some = np.flatnonzero(near.any(0))
                good, others = near[:, some] & (x[rows] @ x[own[some]].T >= threshold), own[some]
                m[rows] += good @ n[others]
                m[others] += n[rows] @ good
                for row, linked in zip(rows, good):
                    apart = others[linked]
                    while len(apart := apart[group[apart] != group[row]]):
                        links.append((ids[row], ids[apart[0]]))
                        group[group == group[apart[0]]] = group[row]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        counted = np.flatnonzero(m)
        return pa.table([
            pa.array(np.concatenate([a, ids[counted]])),
            pa.concat_arrays([pa.array(b), pa.nulls(len(counted), pa.int64())]),
            pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(m[counted])]),
        ], schema=schema)

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *, threshold: float = 0.93
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with equal labels are linked when their cosine, in double precision, is at least
    ``threshold``. Nulls, vectors of zeros or of no length, vectors with a null or non-finite
    component and those without a label are linked with nothing, and neither are vectors of
    different lengths. ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest identifier reachable. Equal vectors are compared as one, however many they are.
    """
    v = F.col("vector")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sound = F.col("label").isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    ) & F.exists(v, lambda c: c != 0)
    rows = rows.withColumn("vector", F.when(sound, v))
    classes = written(
        rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"))
        .withColumn("dim", F.size("vector")),
        "vector-classes",
    )
    sizes = {r["dim"]: r["count"] for r in classes.groupBy("dim").count().collect()}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    sample = classes.where(F.xxhash64("id") / float(1 << 64) + 0.5 <= share).select("id", "dim", "vector").toArrow().sort_by("id")
    dims = sample["dim"].to_numpy()
    indexes = {int(d): VectorIndex.fit(_unit(_matrix(sample.filter(pa.array(dims == d))["vector"])), sizes[d]) for d in np.unique(dims)}

    kind = f"id long, n long, label {dict(classes.dtypes)['label']}, dim int, vector array<double>, list int"
    assigned = written(classes.select("id", "n", "label", "dim", "vector").mapInArrow(_assign(indexes), kind), "vector-lists")
    radii = {d: np.zeros(len(index.centres)) for d, index in indexes.items()}
    for r in assigned.mapInArrow(_distance(indexes), f"{kind}, far double").groupBy("dim", "list").agg(F.max("far").alias("far")).collect():
        if r["dim"] in radii:
            radii[r["dim"]][r["list"]] = r["far"]

    # Lists in their order, end to end, are cut into slices of equal length.
    key = Window.partitionBy("label", "dim")
    lists = (
        assigned.groupBy("label", "dim", "list").agg(F.count(F.lit(1)).alias("length"))
        .withColumn("start", F.sum("length").over(key.orderBy("list")) - F.col("length"))
        .withColumn("total", F.sum("length").over(key))
        .withColumn("slices", F.ceil(F.col("total") / PART))
    )
    lists = written(lists, "vector-list-sizes")

    def slice_at(place):
        return F.floor(place * F.col("slices") / F.col("total")).cast("int")

    # Classes of one slice need no row here, so there are few.
    spans = (
        lists.where("slices > 1")
        .withColumn("other", F.explode(F.sequence(slice_at(F.col("start")), slice_at(F.col("start") + F.col("length") - 1))))
        .groupBy(F.col("label").alias("of_label"), F.col("dim").alias("of_dim"), "other")
        .agg(F.min("list").alias("first"), F.max("list").alias("last"))
    )
    can_meet = F.substring(F.col("reach"), F.col("first") + 1, F.col("last") - F.col("first") + 1).contains("1")
    met = (
        assigned.mapInArrow(_reach(indexes, radii, threshold), f"{kind}, reach string")
        .join(lists, ["label", "dim", "list"])
        .withColumn("slice", slice_at(F.col("start") + F.pmod(F.xxhash64("id"), F.col("length"))))
        .join(F.broadcast(spans), (F.col("label") == F.col("of_label")) & (F.col("dim") == F.col("of_dim")) & can_meet, "left")
        .withColumn("other", F.coalesce("other", F.lit(0)))
        .select("label", "dim", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "id", "n", "list", "vector")
    )
    found = written(
        met.groupBy("label", "dim", "low", "high").applyInArrow(_compare(indexes, threshold), "a long, b long, m long"), "vector-links"
    )
    links = found.where("b is not null").select("a", "b")
    count = classes.select("id", "n")
    beside = found.where("m is not null").groupBy(F.col("a").alias("id")).agg(F.sum("m").alias("m"))
    component = connected_components(links).toDF("id", "component")
    found = count.join(beside, "id", "left").join(component, "id", "left").select(
        "id", (F.col("n") - 1 + F.coalesce("m", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    by_class = classes.select("label", "vector", "id").join(found, "id").drop("id")
    return rows.join(by_class, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
