"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document is the set of its word shingles. Its sketch is filled in rounds: every
round throws each shingle into one random bin, a bin keeps the smallest value of the
first round that reached it, and after as many rounds as there are bins each further
round fills one bin for certain. Two sketches agree in a bin with a probability equal
to the Jaccard similarity of the sets, at the cost of about two hashes per shingle.

Bands of the sketch bring similar documents into common buckets. Within a bucket the
documents are joined by the tree of their most similar sketches. Its edges are checked
on the full sets, and the confirmed links give components. As a sketch only estimates
similarity, a second pass checks every pair of a bucket that may still join two
different components. As such pairs may be many and their documents few, the documents
are sent to the bucket, not the pairs, and one link is kept per two components. Large buckets are compared slice by slice,
and the slices of their largest component are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.components import connected_components
from shipplan.llm.hashing import mix, shingle_set
from shipplan.llm.tables import text_batches, written

#: Bins of a sketch; the first ``BANDS * ROWS`` also form the bands.
BINS = 512
#: At a similarity of 0.8 two documents miss each other in all bands once in 150,000 pairs.
BANDS, ROWS = 30, 5
#: Documents of a bucket that are compared at once.
BUCKET = 1024
#: How far below the threshold the sketch's estimate may lie for a pair to be checked: about four
#: standard deviations, for the tree by the bins of the bands and across components by all bins.
TREE_SLACK, ACROSS_SLACK = 0.13, 0.07
#: Up to so many identifiers (16 MB) are sent to all executors to pick texts; beyond, texts are shuffled.
SENT_IDS = 1 << 21
#: Bytes of text whose sketches are returned together.
BATCH_BYTES = 4 << 20
#: Shingle sets that a task keeps for the next pairs.
KEPT_SETS = 2000

_BANDED = BANDS * ROWS
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def similarity_sketch(items: np.ndarray) -> np.ndarray:
    """The ``BINS`` bins of a non-empty array of distinct hashes."""
    empty = np.uint64(2**64 - 1)
    bins = np.full(BINS, empty)

    def values(turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mix(items ^ _SEEDS[turns, None])
        # The round comes first in a value, so later rounds only reach empty bins.
        return h, (turns[:, None].astype(np.uint64) << np.uint64(54)) | (h >> np.uint64(10))

    # Small sets need many rounds, so several are thrown at once.
    step = -(-4 * BINS // len(items))
    for turn in range(0, BINS, step):
        h, value = values(np.arange(turn, min(turn + step, BINS)))
        np.minimum.at(bins, ((h & np.uint64(0xFFFFFFFF)) % np.uint64(BINS)).ravel(), value.ravel())
        if not (bins == empty).any():
            return bins
    left = np.flatnonzero(bins == empty)
    bins[left] = values(BINS + left)[1].min(axis=1)
    return bins


def _sketches(width: int):
    factors = _SEEDS[:ROWS] | np.uint64(1)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.binary()), ("marks", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                items = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"", width)
                if not len(items):
                    rows.append((doc, 0, None, [], None, None))
                    continue
                bins = similarity_sketch(items)
                keys = mix((bins[:_BANDED].reshape(BANDS, ROWS) * factors).sum(1) + _SEEDS[:BANDS])
                both = np.array([items.sum(), mix(items ^ _SEEDS[0]).sum(), len(items)], np.uint64)
                rows.append((doc, len(items), both.tobytes(), keys.view(np.int64), mix(bins).astype(np.uint8).tobytes(),
                             keys.astype(np.uint32).tobytes()))
            columns = list(zip(*rows)) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return run


def _tree(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Edges of the tree that joins all rows by their most similar sketches, from ``least`` on."""
    n = len(sketches)
    best, other = np.full(n, -1), np.zeros(n, np.int64)
    left, at, edges = np.ones(n, bool), 0, []
    for _ in range(n - 1):
        left[at] = False
        same = np.count_nonzero(sketches == sketches[at], axis=1)
        closer = left & (same > best)
        best[closer], other[closer] = same[closer], at
        at = int(np.argmax(np.where(left, best, -2)))
        if best[at] >= least * _BANDED:
            edges.append((at, int(other[at])))
    return edges


def _across(sketches: np.ndarray, group: np.ndarray, slices: np.ndarray, marks: np.ndarray, key: int, least: float) -> Iterator[tuple[int, int]]:
    """Pairs of rows in different groups whose sketches agree in a share of ``least`` or more.

    Rows of two slices are only compared with the other slice. Of all bands that two rows
    share, only the first gives the pair.
    """
    mark, one_slice = np.uint32(key & 0xFFFFFFFF), slices.min() == slices.max()
    for i in range(1, len(sketches)):
        others = np.flatnonzero((group[:i] != group[i]) & (one_slice | (slices[:i] != slices[i])))
        others = others[np.count_nonzero(sketches[others] == sketches[i], axis=1) >= least * BINS]
        shared = marks[others] == marks[i]
        for j in others[marks[i][shared.argmax(axis=1)] == mark]:
            yield i, int(j)


def _tree_pairs(least: float):
    """Pairs to check for rows sorted by ``key, part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket in _buckets(batches, 2):
            docs, sketches = zip(*(row[2:] for row in bucket))
            edges = _tree(np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, _BANDED), least)
            if edges:
                yield _links((min(docs[i], docs[j]), max(docs[i], docs[j])) for i, j in edges)

    return run


def _buckets(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows grouped by their first ``n_keys`` columns, by which they are sorted."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[:n_keys])


def _links(pairs: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*pairs)], names=["a", "b"])


def _cell_pairs(rows: list[tuple], least: float) -> Iterator[tuple[int, int]]:
    key, _, _, _, groups, slices, sketches, marks = list(zip(*rows))[:8]
    grid = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, BINS)
    bands = np.frombuffer(b"".join(marks), np.uint32).reshape(-1, BANDS)
    return _across(grid, np.array(groups), np.array(slices), bands, key[0], least)


def _candidates(least: float):
    """Of the rows of each cell, those that form a pair to check."""
    schema = pa.schema([("key", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("doc_id", pa.int64()),
                        ("group_id", pa.int64()), ("slice", pa.int32()), ("sketch", pa.binary()), ("marks", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell in _buckets(batches, 3):
            rows = list(cell)
            paired = np.zeros(len(rows), bool)
            for i, j in _cell_pairs(rows, least):
                paired[[i, j]] = True
            if paired.any():
                columns = zip(*(rows[i] for i in np.flatnonzero(paired)))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return run


def _joined_groups(width: int, threshold: float, least: float):
    """Links between the groups of each cell, checked on full sets; none between groups already joined there."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell in _buckets(batches, 3):
            rows = list(cell)
            sets = [shingle_set(row[8], width) for row in rows]
            joined = {row[4]: row[4] for row in rows}
            links = []
            for i, j in _cell_pairs(rows, least):
                one, two = joined[rows[i][4]], joined[rows[j][4]]
                if one != two and _similar(sets[i], sets[j], percent):
                    joined = {group: one if to == two else to for group, to in joined.items()}
                    links.append((rows[i][3], rows[j][3]))
            if links:
                yield _links(links)

    return run


def _similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(two) - common)


def _cells(member: DataFrame) -> DataFrame:
    """``key, low, high, doc_id, group_id, slice`` of all buckets (``key, doc_id, group_id``) with several groups.

    Every two rows of a bucket meet in one cell, unless both belong to its largest group.
    """
    sizes = member.groupBy("key", "group_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("key").agg(
        F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("group_id", F.struct("n", "group_id")).alias("top"), F.count(F.lit(1)).alias("groups")
    )
    rows = member.join(sizes.where("groups > 1").drop("groups"), "key")
    small, top = F.col("size") <= BUCKET, F.col("group_id") == F.col("top")
    n_top = F.when(small, 0).otherwise(F.ceil(F.col("most") / BUCKET)).cast("int")
    n_rest = F.when(small, 1).otherwise(F.ceil((F.col("size") - F.col("most")) / BUCKET)).cast("int")
    dealt = F.xxhash64("doc_id", "key")
    rows = rows.select("key", "doc_id", "group_id", n_top.alias("n_top"), n_rest.alias("n_rest"), (top & ~small).alias("is_top"), dealt.alias("dealt"))
    own = F.when(F.col("is_top"), F.pmod("dealt", "n_top")).otherwise(F.col("n_top") + F.pmod("dealt", "n_rest")).cast("int")
    others = F.sequence(F.when(F.col("is_top"), F.col("n_top")).otherwise(0), F.col("n_top") + F.col("n_rest") - 1)
    rows = rows.select("key", "doc_id", "group_id", own.alias("slice"), F.explode(others).alias("other"))
    return rows.select("key", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "doc_id", "group_id", "slice")


def _confirmed(width: int, threshold: float):
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}

        def set_of(doc: int, text: pa.BinaryScalar) -> np.ndarray:
            if doc not in sets:
                if len(sets) >= KEPT_SETS:
                    sets.clear()
                sets[doc] = shingle_set(text.as_py(), width)
            return sets[doc]

        for batch in batches:
            good = []
            for a, b, text_a, text_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                good.append(_similar(set_of(a, text_a), set_of(b, text_b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles (A-Z as a-z; whole percents) is at least ``threshold``; ``component_id``
    is the smallest identifier reachable over links and ``kept`` marks that document.
    A text with fewer words is one shingle. Null texts and texts without words have no
    shingles and are linked with nothing. Identifiers must be whole numbers and unique.

    Documents with equal sets are one node from the start, however many they are.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketches = written(
        texts.mapInArrow(_sketches(width), "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary, marks binary"),
        "sketches",
    )
    sets = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    nodes = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = written(nodes.select("doc_id", F.explode("bands").alias("key")), "bands")

    def texts_of(ids: DataFrame) -> DataFrame:
        ids = written(ids.distinct(), "pair-ids")
        ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
        return written(texts.join(ids, "doc_id", "left_semi"), "pair-texts")

    buckets = banded.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = (
        banded.join(buckets, "key")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "key"), F.ceil(F.col("size") / BUCKET)))
        .join(nodes.select("doc_id", F.substring("sketch", 1, _BANDED).alias("sketch")), "doc_id")
        .select("key", "part", "doc_id", "sketch")
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", "doc_id")
    )
    pairs = written(buckets.mapInArrow(_tree_pairs(threshold - TREE_SLACK), "a long, b long").distinct(), "pairs")
    needed = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    links = (
        pairs.join(needed.toDF("b", "text_b"), "b")
        .join(needed.toDF("a", "text_a"), "a")
        .mapInArrow(_confirmed(width, threshold), "a long, b long")
    )
    groups = connected_components(links).toDF("doc_id", "group_id")

    cell, least = ["key", "low", "high"], threshold - ACROSS_SLACK
    cells = (
        _cells(banded.join(groups, "doc_id", "left").select("key", "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")))
        .join(nodes.select("doc_id", "sketch", "marks"), "doc_id")
        .select(*cell, "doc_id", "group_id", "slice", "sketch", "marks")
    )
    cells = written(
        cells.repartition(*cell).sortWithinPartitions(*cell, "doc_id").mapInArrow(_candidates(least), cells.schema), "candidates"
    )
    links = (
        cells.join(texts_of(cells.select("doc_id")), "doc_id")
        .select(*cells.columns, "text")
        .repartition(*cell)
        .sortWithinPartitions(*cell, "doc_id")
        .mapInArrow(_joined_groups(width, threshold, least), "a long, b long")
    )
    components = connected_components(groups.union(links)).toDF("first_id", "component_id")
    component = F.coalesce("component_id", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(sets, "set_key", "left")
        .join(components, "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
