"""Exact duplicate documents by merging sorted runs of text digests in a tree.

Each batch of documents becomes a run: its distinct text digests in order, each with the
identifier to keep and the number of copies. Runs belong to nodes, and nodes merge them in
rounds. In each round, groups of nodes exchange their runs slice by slice, so that every
node of a group ends up with one slice of the digests that the group holds. After the last
round each node holds all there is to know about its own slice. A node thus sends one slice
to each node of its group, never to all nodes, and its load stays the same from round to round.

A text that fills a third of the corpus is one entry per run from the start, so no task
ever gathers its copies; the way back to the documents goes through the partitions that
they were written in, for the same reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.tables import written

#: A text's SHA-256 and its length in bytes, which have to agree for texts to count as equal.
KEY = np.dtype("S40")
_SLICES = pa.schema([("node", pa.int32()), ("keys", pa.binary()), ("best", pa.binary()), ("sizes", pa.binary())])
_GROUPS = pa.schema([("key", pa.binary()), ("best", pa.int64()), ("group_size", pa.int64())])
#: Stands for a null identifier; any other is preferred.
_NONE = -(2**63)

Run = tuple[np.ndarray, np.ndarray, np.ndarray]


def merge_runs(keys: np.ndarray, best: np.ndarray, sizes: np.ndarray) -> Run:
    """One sorted run without repeated keys, from sorted runs laid end to end.

    Of equal keys the largest ``best`` stays and the ``sizes`` add up.
    """
    # NumPy's stable sort looks for stretches already in order and merges them.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.maximum.reduceat(best[order], starts), np.add.reduceat(sizes[order], starts)


def _slices(run: Run, node: int, fan_in: int, nodes: int, step: int) -> pa.Table:
    """A node's run cut into slices, one for each node of its group that is to hold some of the keys.

    Written with ``fan_in`` as their base, the numbers of a group's nodes differ in one digit, worth
    ``step``. A key goes to the node that shares this digit with the node where the key ends up.
    """
    keys = run[0]
    head = keys.view(np.uint8).reshape(-1, KEY.itemsize)[:, :4].copy().view(">u4").ravel().astype(np.uint64)
    digit = (head * np.uint64(nodes) >> np.uint64(32)).astype(np.int64) // step % fan_in
    cuts = np.searchsorted(digit, np.arange(1, fan_in))
    parts = [[part.tobytes() for part in np.split(column, cuts)] for column in run]
    first = node - node // step % fan_in * step
    numbers = range(first, first + fan_in * step, step)
    slices = pa.table([pa.array(numbers, pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], schema=_SLICES)
    return slices.filter(pc.greater(pc.binary_length(slices["keys"]), 0))


def _first_runs(fan_in: int, nodes: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId() % nodes
        for batch in batches:
            if len(batch):
                keys = np.array(batch["key"].to_pylist(), KEY)
                best = batch["best"].to_numpy()
                yield from _slices(merge_runs(keys, best, np.ones(len(keys), np.int64)), node, fan_in, nodes, step).to_batches()

    return run


def _merged(table: pa.Table) -> Run:
    columns = (("keys", KEY), ("best", np.int64), ("sizes", np.int64))
    return merge_runs(*(np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in columns))


def _next_runs(fan_in: int, nodes: int, step: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        return _slices(_merged(table), key[0].as_py(), fan_in, nodes, step)

    return run


def _repeated(key: tuple, table: pa.Table) -> pa.Table:
    """The keys of a fully merged run that stand for two documents or more."""
    keys, best, sizes = _merged(table)
    more = sizes > 1
    raw = keys[more].tobytes()
    found = [raw[at : at + KEY.itemsize] for at in range(0, len(raw), KEY.itemsize)]
    return pa.table([pa.array(found, pa.binary()), pa.array(best[more]), pa.array(sizes[more])], schema=_GROUPS)


def _tree(rows: int, run_rows: int, fan_in: int) -> tuple[int, int]:
    """Rounds to merge in, and nodes per group, with ``run_rows`` documents or fewer to a node."""
    rounds = 1
    while fan_in**rounds * run_rows < rows:
        rounds += 1
    group = 1
    while group**rounds * run_rows < rows:
        group += 1
    return rounds, group


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    keep: str = "smallest",
    fan_in: int = 32,
    run_rows: int = 1 << 16,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their texts are the same bytes; a null text counts as
    empty, so null and empty texts form one group. ``keep`` names the document that
    stays, the ``smallest`` or the ``largest`` identifier of its group. Texts are compared
    by SHA-256 and length at every merge. Identifiers are whole numbers; a null one stays only
    where its group has no other. A row repeated with the same identifier is counted, and
    returned, as often as it occurs. An empty table gives an empty result.

    At most ``fan_in`` nodes exchange runs in a round; there is a node for every ``run_rows``
    documents.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more")
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.lpad(F.hex(F.octet_length(text)), 16, "0")
    digests = written(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.unhex(F.concat(F.sha2(text, 256), length)).alias("key"),
            F.spark_partition_id().alias("part"),
        ),
        "text-digests",
    )
    rounds, group = _tree(digests.count(), run_rows, fan_in)
    nodes = group**rounds
    # Flipping all bits turns the order round, so the smallest identifier becomes the largest.
    flipped = (lambda c: c) if keep == "largest" else F.bitwise_not
    steps = [group**i for i in reversed(range(rounds))]
    runs = digests.select("key", F.coalesce(flipped(F.col("doc_id")), F.lit(_NONE)).alias("best")).mapInArrow(
        _first_runs(group, nodes, steps[0]), "node int, keys binary, best binary, sizes binary"
    )
    for step in steps[1:]:
        runs = runs.groupBy("node").applyInArrow(_next_runs(group, nodes, step), "node int, keys binary, best binary, sizes binary")
    merged = runs.groupBy("node").applyInArrow(_repeated, "key binary, best long, group_size long")
    groups = merged.select("key", F.when(F.col("best") != _NONE, flipped(F.col("best"))).alias("keep_id"), "group_size")
    by_part = digests.select("key", "part").distinct().join(groups, "key")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(by_part, ["key", "part"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256"),
    )
