"""SentencePiece encoding and decoding of whole corpora by suffix-array matching.

Works with byte-pair models of the SentencePiece format. A batch of texts is cut into
chunks, a word with the blanks before it, which no piece crosses. The distinct chunks
are laid end to end and indexed by a suffix array; a binary search for every piece of the
vocabulary gives its occurrences as a range of that array. Occurrences are edges between
positions, sorted by where they end. One pass over the positions then relaxes them: the
encoding up to a position is the encoding up to an edge's start plus the edge's piece, for
the one edge whose piece the merges would have left standing next to the piece before it.
That makes the result equal to applying the merges one by one.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.tables import text_batches

BLANK = "▁"
#: Symbols of 16 bits that go into one sort key.
_PER_KEY = 4
#: Bytes of text encoded at once.
BATCH_BYTES = 1 << 20


class PieceModel:
    """The pieces of a byte-pair model and what its merges make of two neighbours."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or spec.normalizer_spec.name != "identity":
            raise ValueError("the model must be byte-pair, with byte fallback and identity normalisation")
        self.text = [p.piece for p in spec.pieces]
        self.rank = {p.piece: (-p.score, i) for i, p in enumerate(spec.pieces) if p.type == 1}
        if any(BLANK in p.lstrip(BLANK) for p in self.rank):
            raise ValueError("the model has pieces that go on after a word's end")
        self.byte = np.array([self.text.index(f"<0x{b:02X}>") for b in range(256)])
        self.spelling = [p.replace(BLANK, " ").encode() for p in self.text]
        for value, i in enumerate(self.byte):
            self.spelling[i] = bytes([value])
        self.prefix = spec.normalizer_spec.add_dummy_prefix
        self.alphabet = {c: i + 1 for i, c in enumerate(sorted({c for p in self.rank for c in p}))}
        # A line feed ends a chunk where no piece holds one.
        self.chunk = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if "\n" in self.alphabet else f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")
        # Pieces that the merges don't build from their own characters never occur.
        halves = {p: self.merged(p, 2) for p in self.rank}
        self.pieces = [(p, i) for p, (_, i) in self.rank.items() if len(p) == 1 or len(halves[p]) == 2 and "".join(halves[p]) in self.rank]
        self.longest = max(len(p) for p, _ in self.pieces)
        self._set_seams(halves)

    def merged(self, text: str, until: int = 1) -> list[str]:
        """The pieces of a short text: of all neighbours that form a piece, the best and leftmost pair merges first."""
        parts = list(text)
        while len(parts) > until:
            best = min(
                ((self.rank[parts[i] + parts[i + 1]][0], i) for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in self.rank),
                default=None,
            )
            if best is None:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts

    def _set_seams(self, halves: dict[str, list[str]]) -> None:
        """What stands at either edge of each piece while it is being merged, and all pairs that form a piece."""
        n = len(self.text)
        self.cost = np.full(n + 1, np.inf)
        for p, (cost, i) in self.rank.items():
            self.cost[i] = cost if len(p) > 1 else -1
        edge = {0: np.full(n + 1, n), 1: np.full(n + 1, n)}
        plain = np.ones(n + 1, bool)
        for p, i in self.pieces:
            if len(p) > 1:
                for side in (0, 1):
                    part = self.rank[halves[p][side]][1]
                    edge[side][i] = part
                    plain[i] &= self.cost[part] < self.cost[i] < 1e8
        self.first, self.last = edge[0], edge[1]
        for _ in range(self.longest):
            plain &= plain[self.first] & plain[self.last]
        self.plain = plain
        joins = [(self.rank[p[:k]][1] * (1 << 32) + self.rank[p[k:]][1], cost)
                 for p, (cost, _) in self.rank.items() for k in range(1, len(p)) if p[:k] in self.rank and p[k:] in self.rank]
        joins = np.array(sorted(joins))
        self.join, self.join_cost = joins[:, 0].astype(np.int64), joins[:, 1]

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces would stay as it is if its text were merged anew.

        It would not if parts at the seam, while both stand there, form a piece that is
        merged before either part goes on into its own piece. Where costs are equal, or
        fall from a part to its piece, the two are merged for real instead.
        """
        pairs, back = np.unique(left * (1 << 32) + right, return_inverse=True)
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        out, tied = np.ones(len(pairs), bool), ~(self.plain[a] & self.plain[b])
        none = len(self.text)
        rows, s, s_until = np.arange(len(pairs)), a, np.full(len(pairs), np.inf)
        while len(rows):
            some, u, u_until = np.arange(len(rows)), b[rows], np.full(len(rows), np.inf)
            while len(some):
                pair = s[some] * (1 << 32) + u
                spot = np.minimum(np.searchsorted(self.join, pair), len(self.join) - 1)
                when = np.maximum(np.maximum(self.cost[s[some]], self.cost[u]), self.join_cost[spot])
                until = np.minimum(s_until[some], u_until)
                out[rows[some[(self.join[spot] == pair) & (when < until)]]] = False
                tied[rows[some[(self.join[spot] == pair) & (when == until)]]] = True
                u, u_until = self.first[u], self.cost[u]
                go = (u != none) & out[rows[some]]
                some, u, u_until = some[go], u[go], u_until[go]
            s, s_until = self.last[s], self.cost[s]
            go = (s != none) & out[rows]
            rows, s, s_until = rows[go], s[go], s_until[go]
        for k in np.flatnonzero(tied):
            one, two = self.text[a[k]], self.text[b[k]]
            out[k] = self.merged(one + two) == [one, two]
        return out[back]


def suffix_edges(symbols: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and piece of every occurrence of a piece in ``symbols``.

    ``symbols`` holds numbers of the alphabet with zeros, which no piece contains,
    wherever an occurrence must not go on.
    """
    n_keys = -(-model.longest // _PER_KEY)
    padded = np.concatenate([symbols, np.zeros(n_keys * _PER_KEY, np.uint64)])
    key = sum(padded[i : len(padded) - _PER_KEY + 1 + i] << np.uint64(16 * (_PER_KEY - 1 - i)) for i in range(_PER_KEY))
    order = np.flatnonzero(symbols)
    order = order[np.argsort(key[order], kind="stable")]
    starts, lengths, ids = [], [], []
    by_keys: dict[int, list[tuple[str, int]]] = {}
    for piece, i in model.pieces:
        by_keys.setdefault(-(-len(piece) // _PER_KEY), []).append((piece, i))
    for k in range(1, n_keys + 1):
        # Suffixes in the order of their first k keys; those that no longer piece starts like are left out.
        if k > 1:
            stems = np.unique(_keys(np.array([[model.alphabet[c] for c in p[: (k - 1) * _PER_KEY]] for p, _ in model.pieces
                                              if len(p) > (k - 1) * _PER_KEY], np.uint64))[:, -1])
            ends = key[order + (k - 2) * _PER_KEY]
            order = order[stems[np.minimum(np.searchsorted(stems, ends), len(stems) - 1)] == ends]
            order = order[np.lexsort([key[order + j * _PER_KEY] for j in range(k - 1, -1, -1)])]
        group = by_keys.get(k, [])
        if not group or not len(order):
            continue
        columns = [key[order + j * _PER_KEY] for j in range(k)]
        text = np.array([[model.alphabet[c] for c in p.ljust(k * _PER_KEY, "\0")[: len(p)]] + [0] * (k * _PER_KEY - len(p)) for p, _ in group], np.uint64)
        low = _keys(text)
        high = _keys(np.where(np.arange(k * _PER_KEY) < np.array([[len(p)] for p, _ in group]), text, np.uint64(0xFFFF)))
        left, right = np.zeros(len(group), np.int64), np.full(len(group), len(order))
        for j in range(k):
            left, right = _narrow(columns[j], left, right, low[:, j], high[:, j])
        count = right - left
        at = np.repeat(left, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts.append(order[at])
        lengths.append(np.repeat([len(p) for p, _ in group], count))
        ids.append(np.repeat([i for _, i in group], count))
    if not starts:
        return (np.empty(0, np.int64),) * 3
    return np.concatenate(starts), np.concatenate(lengths), np.concatenate(ids)


def _keys(text: np.ndarray) -> np.ndarray:
    grouped = text.reshape(len(text), -1, _PER_KEY)
    return sum(grouped[:, :, i] << np.uint64(16 * (_PER_KEY - 1 - i)) for i in range(_PER_KEY))


def _narrow(column: np.ndarray, left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search of every range ``left:right``, sorted within, for the keys from ``low`` to ``high``."""
    def first(bound: np.ndarray, above: bool) -> np.ndarray:
        a, b = left.copy(), right.copy()
        while (open_ := a < b).any():
            mid = (a + b) // 2
            value = column[np.minimum(mid, len(column) - 1)]
            before = (value <= bound) if above else (value < bound)
            a, b = np.where(open_ & before, mid + 1, a), np.where(open_ & ~before, mid, b)
        return a

    return first(low, False), first(high, True)


def encode_chunks(chunks: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """All pieces of all chunks in order, and how many belong to each chunk."""
    points = np.frombuffer("\0".join([*chunks, ""]).encode("utf-32-le"), np.uint32)
    distinct, back = np.unique(points, return_inverse=True)
    symbols = np.array([model.alphabet.get(chr(c), 0) for c in distinct], np.uint64)[back]
    sizes = np.array([len(c) for c in chunks])
    begin = np.cumsum(sizes + 1) - sizes - 1
    start, length, piece = suffix_edges(symbols, model)
    # A character outside the alphabet is an edge of its own, spelled in bytes later on.
    chunk_of = np.repeat(np.arange(len(chunks)), sizes + 1)
    inner = np.ones(len(points), bool)
    inner[begin + sizes] = False
    other = np.flatnonzero(inner & (symbols == 0))
    start, length = np.concatenate([start, other]), np.concatenate([length, np.ones(len(other), np.int64)])
    piece = np.concatenate([piece, -2 - points[other].astype(np.int64)])
    depth = start + length - begin[chunk_of[start]]
    order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
    start, length, piece, depth = start[order], length[order], piece[order], depth[order]
    # Relax: the last piece of the encoding up to each position, all chunks at once.
    last, size = np.full(len(points) + 1, -1), np.zeros(len(points) + 1, np.int64)
    reached = np.zeros(len(points) + 1, bool)
    reached[begin] = True
    cuts = np.flatnonzero(np.diff(depth)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(depth)]):
        s, n, p = start[lo:hi], length[lo:hi], piece[lo:hi]
        ok = reached[s]
        s, n, p = s[ok], n[ok], p[ok]
        ok = (p < 0) | (last[s] < 0)
        ask = np.flatnonzero(~ok)
        ok[ask] = model.fit(last[s[ask]], p[ask])
        s, n, p = s[ok], n[ok], p[ok]
        last[s + n], size[s + n], reached[s + n] = p, n, True
    # Walk back from the ends of all chunks at once.
    at, floor, used = begin + sizes, begin, np.zeros(len(points) + 1, bool)
    while len(at := at[going := at > floor]):
        floor = floor[going]
        used[at] = True
        at = at - size[at]
    ends = np.flatnonzero(used)
    ids, owner = last[ends], chunk_of[ends - 1]
    spelled = np.flatnonzero(ids < 0)
    if len(spelled):
        codes = [chr(-2 - int(c)).encode() for c in ids[spelled]]
        times = np.ones(len(ids), np.int64)
        times[spelled] = [len(c) for c in codes]
        owner, ids = np.repeat(owner, times), np.repeat(ids, times)
        ids[ids < 0] = model.byte[np.frombuffer(b"".join(codes), np.uint8)]
    return ids, np.bincount(owner, minlength=len(chunks))


def encode_texts(texts: list[str], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all texts in order, and how many belong to each text."""
    number: dict[str, int] = defaultdict(count().__next__)
    numbers, sizes = array("q"), []
    for text in texts:
        text = text.replace(" ", BLANK)
        found = model.chunk.findall(BLANK + text if text and model.prefix else text)
        numbers.extend(map(number.__getitem__, found))
        sizes.append(len(found))
    if not number:
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    chunks = np.frombuffer(numbers, np.int64)
    pieces, n = encode_chunks(list(number), model)
    begin, n = (np.cumsum(n) - n)[chunks], n[chunks]
    ends = np.cumsum(n)
    ids = pieces.astype(np.int32)[np.repeat(begin - ends + n, n) + np.arange(ends[-1])]
    return ids, np.diff(np.concatenate([[0], ends])[np.cumsum([0, *sizes])])


def decode_pieces(ids: np.ndarray, model: PieceModel) -> str:
    """The text that ``ids`` stand for; bytes that form no character become replacement marks."""
    text = b"".join(map(model.spelling.__getitem__, ids.tolist())).decode(errors="replace")
    return text[1:] if model.prefix and text.startswith(" ") else text


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", *, decoded: bool = False) -> DataFrame:
    """``doc_id, pieces`` for every document, ``pieces`` being the numbers of its pieces.

    ``model`` is the content of a SentencePiece model file. The result equals that of
    merging pair by pair. Characters outside the vocabulary are spelled in byte pieces.
    Null and empty texts have no pieces. With ``decoded``, a third column ``text`` holds what
    the pieces stand for; this needs less memory than to call ``decode`` on the result.
    """
    vocabulary = PieceModel(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES):
            ids, sizes = encode_texts([t or "" for t in batch["text"].to_pylist()], vocabulary)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            columns = {"doc_id": batch["doc_id"], "pieces": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))}
            if decoded:
                columns["text"] = pa.array([decode_pieces(ids[lo:hi], vocabulary) for lo, hi in zip(ends, ends[1:])], pa.string())
            yield pa.record_batch(columns)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, pieces array<int>" + (", text string" if decoded else ""))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id, pieces``) with the ``text`` its pieces stand for; null pieces give null."""
    schema = pa.schema([("doc_id", pa.int64()), ("pieces", pa.list_(pa.int32())), ("text", pa.string())])
    vocabulary = PieceModel(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_pieces(p.values.to_numpy(), vocabulary) if p.is_valid else None for p in batch["pieces"]]
            yield pa.record_batch([batch["doc_id"], batch["pieces"].cast(schema.types[1]), pa.array(texts, pa.string())], schema=schema)

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, pieces array<int>, text string")
