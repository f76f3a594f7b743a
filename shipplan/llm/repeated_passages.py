"""Removal of passages that repeat earlier text, byte by byte.

A byte goes when a string of ``length`` bytes that covers it also starts earlier in
the corpus. Comparing every position with every other would move the corpus many times
over, so work is spent where text repeats:

1. Every window of ``length`` bytes has a key, the smallest hash of the short strings
   in it. Neighbouring windows mostly share their key and equal windows always do. Per
   block of documents, the distinct keys go out as sorted runs; merging the runs shows
   which keys occur twice.
2. Only the text around those keys is sent on, to one partition per range of keys. Each
   partition keeps a family of suffix arrays: a batch of new suffixes is sorted, scanned
   against the sorted levels for matches, and becomes a level of its own; levels of
   equal size merge, so their number grows with the logarithm of the suffixes.
   Suffixes are sorted by a fingerprint of their first ``length`` bytes, the only
   bytes that matter here; equal ones are neighbours as in the order of the bytes.
3. Of each match the later start goes back to its document's block, where the covered
   bytes are cut out.

Texts are read in blocks dealt out by a hash of the identifier. A passage that a third of
all documents share is sent once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.hashing import mix

#: Bytes of the short strings whose smallest hash is a window's key.
GRAM = 16
#: Bytes of text in a block of documents, and per range of keys.
BLOCK_BYTES = 8 << 20
#: Bytes hashed at once; a longer text is taken in overlapping pieces.
PIECE = 1 << 20

_random = np.random.default_rng(7)
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_BASE = int(_random.integers(1, 2**62)) * 2 + 1


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position on, built by doubling."""
    part, size, total, done = _BYTE[data], 1, None, 0
    while True:
        if length & size:
            if total is None:
                total = part
            else:
                n = len(data) - done - size + 1
                total = total[:n] * np.uint64(pow(_BASE, size, 2**64)) + part[done : done + n]
            done += size
        if done == length:
            return mix(total)
        part = part[:-size] * np.uint64(pow(_BASE, size, 2**64)) + part[size:]
        size *= 2


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``width`` values from every position on."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return values if size == width else pick(values[: len(values) - width + size], values[width - size :])


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - length + 1), PIECE):
        yield at, data[at : at + PIECE + length - 1]


def _window_keys(piece: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a piece's short strings, and the smallest in each of its windows.

    Small hashes crowd at the low end, so they are mixed again before they serve as keys.
    """
    grams = string_hashes(piece, GRAM)
    return grams, _sliding(np.minimum, grams, length - GRAM + 1)


def _key_run(length: int):
    """A block's distinct window keys, in sorted runs per range of keys; twice where the block repeats them."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts, ranges = [], table["n_ranges"][0].as_py()
        for text in table["text"]:
            for _, piece in _pieces(text.as_py(), length):
                grams, keys = _window_keys(piece, length)
                # A short string counts where it is the smallest of some window.
                wide = np.concatenate([np.zeros(length - GRAM, np.uint64), keys, np.zeros(length - GRAM, np.uint64)])
                parts.append(grams[_sliding(np.maximum, wide, length - GRAM + 1) == grams])
        keys, counts = np.unique(mix(np.concatenate(parts or [np.empty(0, np.uint64)])), return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))
        cuts = np.searchsorted(keys, _bounds(ranges))
        runs = [r.tobytes() for r in np.split(keys, cuts)]
        return pa.table({"range": pa.array(range(ranges), pa.int32()), "block": pa.array([key[0].as_py()] * ranges, pa.int32()),
                         "keys": pa.array(runs, pa.binary())})

    return run


def _bounds(ranges: int) -> np.ndarray:
    """The first key of every range but the first."""
    return np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)


def _shared_keys(key: tuple, table: pa.Table) -> pa.Table:
    """Of each block's run, the keys that occur twice or more among all blocks."""
    runs = [np.frombuffer(r.as_py(), np.uint64) for r in table["keys"]]
    keys, counts = np.unique(np.concatenate(runs), return_counts=True)
    shared = keys[counts > 1]
    out = [np.intersect1d(r, shared).tobytes() for r in runs]
    return pa.table({"block": table["block"], "keys": pa.array(out, pa.binary())})


_STARTS = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int64()),
                     ("n", pa.int32()), ("context", pa.binary())])


def _contexts(length: int):
    """The text of every stretch of windows with one shared key, ``n`` windows from ``first`` on.

    Of equal stretches within the block only the first is sent with its text; the others
    are known to repeat it and go on without.
    """

    def run(key: tuple, docs: pa.Table, shared: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(k.as_py(), np.uint64) for k in shared["keys"]] or [np.empty(0, np.uint64)]))
        if not len(keys) or not len(docs):
            return _STARTS.empty_table()
        rows, seen = [], set()
        bounds = _bounds(docs["n_ranges"][0].as_py())
        docs = docs.sort_by("doc_id")
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
            text = text.as_py()
            for at, piece in _pieces(text, length):
                _, own = _window_keys(piece, length)
                starts = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
                ends = np.append(starts[1:], len(own))
                own = mix(own[starts])
                spot = np.searchsorted(keys, own)
                for i in np.flatnonzero(keys[np.minimum(spot, len(keys) - 1)] == own):
                    first, n = at + int(starts[i]), int(ends[i] - starts[i])
                    context = text[first : first + n + length - 1]
                    mark = hashlib.blake2b(context, digest_size=16).digest()
                    rows.append((int(np.searchsorted(bounds, own[i], "right")), key[0].as_py(), doc, first, n,
                                 None if mark in seen else context))
                    seen.add(mark)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, _STARTS.types)], schema=_STARTS)

    return run


class SuffixLevels:
    """Sorted arrays of suffixes, each with the earliest place where it starts.

    A new batch is scanned against every level and then becomes a level itself; while the
    last two levels are of like size, they merge.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, marks: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Add suffixes by fingerprint; returns the places of those that also start earlier.

        A place of an older batch is returned when the new batch holds an earlier one.
        Every place but the earliest of its suffix is returned exactly once.
        """
        order = np.lexsort((places["at"], places["doc"], marks))
        marks, places = marks[order], places[order]
        new = np.concatenate(([True], marks[1:] != marks[:-1]))
        later = [places[~new]]
        marks, places = marks[new], places[new]
        for known, where in self.levels:
            spot = np.minimum(np.searchsorted(known, marks), len(known) - 1)
            hit = np.flatnonzero(known[spot] == marks)
            old, own = where[spot[hit]], places[hit]
            first = (old["doc"] < own["doc"]) | ((old["doc"] == own["doc"]) & (old["at"] < own["at"]))
            later.append(np.where(first, own, old))
            where[spot[hit]] = np.where(first, old, own)
            rest = np.ones(len(marks), bool)
            rest[hit] = False
            marks, places = marks[rest], places[rest]
        if len(marks):
            self.levels.append((marks, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(), self.levels.pop()
            marks, places = np.concatenate([a, b]), np.concatenate([x, y])
            order = np.argsort(marks, kind="stable")
            self.levels.append((marks[order], places[order]))
        return np.concatenate(later)


_PLACE = np.dtype([("doc", np.int64), ("at", np.int32), ("block", np.int32)])
_REPEATS = pa.schema([("block", pa.int32()), ("doc_id", pa.int64()), ("first", pa.int64()), ("n", pa.int32())])


def _later_starts(length: int):
    """Stretches of window starts that repeat earlier text, from stretches of text by range of keys."""

    def stretches(places: np.ndarray) -> pa.RecordBatch:
        places = places[np.lexsort((places["at"], places["doc"]))]
        new = np.ones(len(places), bool)
        new[1:] = (places["doc"][1:] != places["doc"][:-1]) | (places["at"][1:] != places["at"][:-1] + 1)
        starts = np.flatnonzero(new)
        head = places[starts]
        n = np.diff(np.append(starts, len(places)))
        return pa.record_batch([pa.array(c.astype(t)) for c, t in
                                ((head["block"], "i4"), (head["doc"], "i8"), (head["at"], "i8"), (n, "i4"))], schema=_REPEATS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixLevels()
        for batch in batches:
            known = batch.filter(batch["context"].is_null())
            if len(known):
                yield known.select(["block", "doc_id", "first", "n"])
            batch = batch.filter(batch["context"].is_valid())
            if not len(batch):
                continue
            data = np.frombuffer(b"".join(batch["context"].to_pylist()), np.uint8)
            block, doc, first, n = (batch[c].to_numpy() for c in ("block", "doc_id", "first", "n"))
            sizes = n.astype(np.int64) + length - 1
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            marks = string_hashes(data, length)[np.repeat(np.cumsum(sizes) - sizes, n) + offset]
            places = np.empty(len(marks), _PLACE)
            places["doc"], places["at"], places["block"] = np.repeat(doc, n), np.repeat(first, n) + offset, np.repeat(block, n)
            yield stretches(index.add(marks, places))

    return run


def _cut(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept", pa.binary())])

    def run(key: tuple, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        repeats = repeats.sort_by([("doc_id", "ascending"), ("first", "ascending")])
        owner, first, n = (repeats[c].to_numpy() for c in ("doc_id", "first", "n"))
        rows = []
        for doc, text in zip(docs["doc_id"].to_pylist(), docs["text"]):
            text, kept, at, spans = text.as_py(), [], 0, 0
            for i in range(*np.searchsorted(owner, [doc, doc + 1])):
                if first[i] > at or not spans:
                    kept.append(text[at : first[i]])
                    spans += 1
                at = max(at, int(first[i] + n[i]) + length - 1)
            kept = b"".join([*kept, text[at:]])
            rows.append((doc, len(text), len(text) - len(kept), spans, kept))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, schema.types)], schema=schema)

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 100) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes).

    Texts are taken as UTF-8 bytes, null as empty. Each byte covered by a string of
    ``length`` bytes that also starts earlier (in a document with a smaller identifier, or
    further ahead in the same one) is removed; overlapping copies count and strings are
    judged on the given texts. ``n_spans`` counts the maximal removed runs. Matches never
    cross documents. Identifiers must be unique whole numbers below 2**63 - 1.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-n_bytes // BLOCK_BYTES))
    texts = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("block"), "doc_id", "text", F.lit(n).alias("n_ranges"))
    blocks = texts.groupBy("block")
    runs = blocks.applyInArrow(_key_run(length), "range int, block int, keys binary")
    shared = runs.groupBy("range").applyInArrow(_shared_keys, "block int, keys binary")
    contexts = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        _contexts(length), "range int, block int, doc_id long, first long, n int, context binary"
    )
    # Stretches already known to repeat need no comparison, so they spread over all tasks.
    known = F.when(F.col("context").isNull(), F.col("doc_id"))
    repeats = contexts.repartition("range", known).mapInArrow(_later_starts(length), "block int, doc_id long, first long, n int")
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
