"""Hard negatives for contrastive training: other-label vectors almost as close as a positive.

An anchor's positives are its best-scoring rows of the same label. A negative suits a positive
when its score lies between a share of the positive's score and that score. These windows
overlap, so the positives' scores cut the scale into disjoint slots instead: each task keeps the
best few rows of every slot, further combiners keep the best few of those, and a window is
answered by going through the slots from its upper limit downwards.

Anchors meet all rows block by block. Blocks are dealt by a hash of the identifier, so a label
that holds a large part of all rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipplan.llm.tables import written

#: Vector components in a block, as planned, and the rows below which a block is not cut further.
BLOCK_VALUES, LEAST_ROWS = 1 << 20, 1024
#: Scores worked out at once in a task.
SCORES = 1 << 22


def _labels(*tables: pa.Table) -> list[np.ndarray]:
    """The labels of all tables as common numbers."""
    codes = pa.chunked_array([c for t in tables for c in t["label"].chunks], tables[0]["label"].type).combine_chunks().dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum([len(t) for t in tables])[:-1])


def _vectors(table: pa.Table, rows: np.ndarray, scale: float) -> np.ndarray:
    """The scaled whole components of ``rows``, whose vectors have one length."""
    flat = table["vector"].combine_chunks().take(pa.array(rows)).flatten().to_numpy().astype(np.float64)
    return np.floor(scale * flat).reshape(len(rows), -1)


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * x.shape[1] < 2**53:
        return (x @ y.T).astype(np.int64)
    return x.astype(np.int64) @ y.astype(np.int64).T


def _blocks(anchors: pa.Table, rows: pa.Table, scale: float, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some anchors, some rows of equal vector length and their scores, until all have met.

    With ``same_label`` only rows of the anchors' label are scored.
    """
    a_label, r_label = _labels(anchors, rows) if same_label else (np.zeros(len(anchors), int), np.zeros(len(rows), int))
    a_size, r_size = (t["vector"].combine_chunks().value_lengths().to_numpy() for t in (anchors, rows))
    for size, label in np.unique(np.stack([a_size, a_label]), axis=1).T:
        of = np.flatnonzero((r_size == size) & (r_label == label))
        asked = np.flatnonzero((a_size == size) & (a_label == label))
        if len(of):
            x, y = _vectors(anchors, asked, scale), _vectors(rows, of, scale)
            step = max(1, SCORES // len(of))
            for at in range(0, len(asked), step):
                yield asked[at : at + step], of, _products(x[at : at + step], y)


def _first(k: int, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the ``k`` best scores of every anchor and slot, ties by the smaller identifier."""
    order = np.lexsort([ids, -score, slot, anchor])
    starts = np.flatnonzero(np.diff(anchor[order], prepend=-1) | np.diff(slot[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


def _table(parts: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 4
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["anchor_id", "slot", "id", "score"])


def _best_positives(scale: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of a block, each anchor's ``k`` best rows of its own label."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        a_ids, ids, out = anchors["id"].to_numpy(), rows["id"].to_numpy(), []
        for asked, of, score in _blocks(anchors, rows, scale, True) if len(anchors) and len(rows) else ():
            score[a_ids[asked][:, None] == ids[of]] = np.iinfo(np.int64).min
            last = np.partition(score, -min(k, len(of)), 1)[:, [-min(k, len(of))]]
            a, r = np.nonzero((score >= last) & (score > np.iinfo(np.int64).min))
            s = score[a, r]
            best = _first(k, a, np.zeros(len(a), int), s, ids[of[r]])
            out.append((a_ids[asked[a[best]]], np.zeros(len(best)), ids[of[r[best]]], s[best]))
        return _table(out)

    return run


def _best_negatives(scale: float, percent: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of a block, the ``k`` best rows of other labels in every slot of each anchor."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return _table([])
        a_ids, ids, out = anchors["id"].to_numpy(), rows["id"].to_numpy(), []
        a_label, r_label = _labels(anchors, rows)
        # Upper limits in descending order; a row of slot n lies below the first n of them only.
        limits = anchors["limits"].to_pylist()
        upper = np.array([row + [-1] * (max(map(len, limits)) - len(row)) for row in limits], np.int64)
        lowest = np.where(upper >= 0, upper, np.iinfo(np.int64).max).min(1)
        for asked, of, score in _blocks(anchors, rows, scale, False):
            near = (score <= upper[asked, :1]) & (100 * score >= percent * lowest[asked, None]) & (a_label[asked, None] != r_label[of])
            a, r = np.nonzero(near)
            s, own = score[a, r], upper[asked[a]]
            slot = (own >= s[:, None]).sum(1)
            good = 100 * s >= percent * own[np.arange(len(s)), slot - 1]
            a, r, s, slot = a[good], r[good], s[good], slot[good]
            best = _first(k, a, slot, s, ids[of[r]])
            out.append((a_ids[asked[a[best]]], slot[best], ids[of[r[best]]], s[best]))
        return _table(out)

    return run


def hard_negatives(
    vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    *, scale: float = 256, n_positives: int = 5, percent: int = 80, n_negatives: int = 5,
) -> DataFrame:
    """Hard negatives of every row for which ``anchors``, a condition on ``vectors``, holds.

    The score of two rows is the inner product of their components, each multiplied by ``scale``
    and rounded down; higher comes first, ties go to the smaller identifier. An anchor's
    positives are its first ``n_positives`` other rows of the same label. For each, the first
    ``n_negatives`` rows of other labels are returned that score at most as much as it does, and
    at least ``percent`` percent of that: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Positives without such rows are missing.

    Rows without an identifier, a label or a vector, or with a null or non-finite component take
    no part, and vectors of different lengths don't meet. Of rows that share an identifier, the
    one with the smallest label, then vector, counts. Scores must fit 64 bits.
    """
    v = F.col("vector")
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall(v, lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c)), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), anchors.alias("anchor"))
    rows = written(rows.where(sound).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "vectors")
    asked = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    n, values = rows.agg(F.count("*"), F.sum(F.size(v))).first()
    asked_values = asked.agg(F.sum(F.size(v))).first()[0]
    wanted = min(n // LEAST_ROWS, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    of_rows = max(1, wanted, -(-(values or 0) // BLOCK_VALUES))
    of_anchors = max(1, -(-(asked_values or 0) // BLOCK_VALUES))

    def meet(asked: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        """What ``find`` returns for every block of anchors with every block of rows."""
        def part(n: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

        def every(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

        # Names given anew keep the columns apart from those of ``rows``, of which anchors are a part.
        left = asked.toDF(*asked.columns).withColumn("i", part(of_anchors)).withColumn("j", every(of_rows))
        right = rows.withColumn("j", part(of_rows)).withColumn("i", every(of_anchors))
        return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(find, "anchor_id long, slot long, id long, score long")

    def best(found: DataFrame, k: int) -> DataFrame:
        """The first ``k`` rows of every anchor and slot."""
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)

    positives = best(meet(asked, _best_positives(scale, n_positives)), n_positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives"))
    positives = written(positives, "positives")
    limits = positives.select(F.col("anchor_id").alias("id"), F.col("positives.score").alias("limits")).where("limits[0] >= 0")
    slots = best(meet(asked.join(limits, "id"), _best_negatives(scale, percent, n_negatives)), n_negatives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("slots"))
    # The slots from a positive's own downwards, in order, hold the window below its score.
    window = F.filter("slots", lambda s: (s["slot"] >= F.col("positive.place")) & (100 * s["score"] >= percent * F.col("positive.score")))
    return (
        positives.join(slots, "anchor_id").withColumn("positive", F.explode("positives"))
        .select("anchor_id", "positive", F.posexplode(F.slice(window, 1, n_negatives)).alias("rank", "negative"))
        .select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"))
    )
