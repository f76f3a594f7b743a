"""Alignment of the tokens of two tokenizers over whole corpora.

A byte-level byte-pair tokenizer (A) and a SentencePiece tokenizer (B) cut the same text at
different places. Where tokens of both end at the same byte, the text falls into groups, and
the two tokens that end there are linked. Counting over the corpus how often two tokens are
linked tells which tokens of one vocabulary stand for which of the other.

All documents of a batch are merged in lockstep: one vector holds a place in A and a place in B
for each of them, every step moves on whichever token ends first, and documents that are
through leave the vector. Both tokenizers only see each distinct word of a batch once.

The counts of a block of documents are added up over the corpus and sent back to that block
alone, so neither the links nor the table of pairs is ever in one place.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shipplan.llm.tables import text_batches

#: Bytes of text aligned at once; also a block, whose links are counted together.
BATCH_BYTES = 4 << 20
#: A longer document is merged in parts of about this many tokens, cut between words.
LANE = 1024
#: Bytes of words that a tokenizer gets as one text.
JOINED = 16 << 10

BLANK = "▁"
#: A word with the white space before it. Neither tokenizer joins a blank to the word before.
_WORD = re.compile(r"(?s).[^ ]*(?:(?<=\s) [^ ]*| \Z)*")


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens and how their numbers are written."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Tasks run side by side already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        shown = _shown_bytes()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(shown[c] for c in token) if all(c in shown for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in pieces)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Numbers as text, once followed by a comma and once by what ends the tokens of a group.
        width = len(str(max(len(self.a_bytes), len(self.b_bytes)))) + 1
        self.b_at = 2 * len(self.a_bytes)
        self.written = np.array([f"{i}{end}" for n, last in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";")) for end in (",", last) for i in range(n)], f"S{width}")
        self.written_sizes = np.char.str_len(self.written)

    def words(self, text: str) -> list[str]:
        """The text after a blank, cut where both tokenizers surely cut."""
        return _WORD.findall(" " + text) if self.by_word else [" " + text]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of A and how many each word has, the same for B, and whether both spell the word.

        Words are joined for the tokenizers, as no token goes from one into the next.
        """
        if not words:
            return (np.empty(0, np.int64),) * 4 + (np.empty(0, bool),)
        sizes = np.cumsum([len(w.encode()) for w in words])
        # White space at the end of a document's last word would run on into the next word.
        ended = np.array([w[-1].isspace() for w in words[:-1]], bool)
        edges = [0, *(np.flatnonzero(ended | (np.diff(sizes // JOINED) > 0)) + 1), len(words)]
        texts = ["".join(words[lo:hi]) for lo, hi in zip(edges, edges[1:])]
        a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([t[1:] for t in texts], num_threads=1)
        same = np.ones(len(words), bool)
        for i, text in enumerate(texts):
            if not _spell(a[i], self.a_bytes) == text.encode() == _spell(b[i], self.b_bytes):
                # Some word is spelled otherwise: it is left without tokens, and the others are encoded on their own.
                lo, hi = edges[i], edges[i + 1]
                own_a = [e.ids for e in self.a.encode_batch_fast(words[lo:hi], add_special_tokens=False)]
                own_b = self.b.encode([w[1:] for w in words[lo:hi]], num_threads=1)
                same[lo:hi] = [_spell(x, self.a_bytes) == w.encode() == _spell(y, self.b_bytes) for w, x, y in zip(words[lo:hi], own_a, own_b)]
                a[i], b[i] = ([t for k, row in enumerate(rows) if same[lo + k] for t in row] for rows in (own_a, own_b))
        sizes = np.cumsum(np.diff(sizes, prepend=0) * same)
        out = []
        for rows, lengths in ((a, self.a_sizes), (b, self.b_sizes)):
            tokens = np.concatenate([np.array(row, np.int64) for row in rows])
            out += [tokens, np.diff(np.searchsorted(np.cumsum(lengths[tokens]), sizes, "right"), prepend=0)]
        return *out, same


def _spell(tokens: list[int], spelling: list[bytes]) -> bytes:
    return b"".join(map(spelling.__getitem__, tokens))


def _shown_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _gather(tokens: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the words ``numbers`` in order, and how many there are up to each word."""
    begin, n = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
    ends = np.cumsum(n)
    return tokens[np.repeat(begin - ends + n, n) + np.arange(n.sum())], np.concatenate([[0], ends])


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_from: np.ndarray, b_from: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of A and of B end where a token of the other ends, as sorted positions that belong together.

    ``a_ends`` and ``b_ends`` grow over all documents; document ``k`` holds the tokens from
    ``a_from[k]`` to ``a_from[k + 1]``, and those of both tokenizers end at the same byte.
    """
    a, b, stop = a_from[:-1], b_from[:-1], a_from[1:]
    going = a < stop
    a, b, stop = a[going], b[going], stop[going]
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        linked = a_end == b_end
        a_cut[a[linked]] = b_cut[b[linked]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.flatnonzero(a_cut), np.flatnonzero(b_cut)


def _between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many sorted ``values`` lie in each stretch between two ``edges``."""
    return np.diff(np.searchsorted(values, edges))


def align_texts(texts: list[str], pair: TokenizerPair) -> dict[str, pa.Array | np.ndarray]:
    """The columns of ``align`` for a batch of texts, without identifiers."""
    number: dict[str, int] = defaultdict(count().__next__)
    numbers, sizes = array("q"), []
    for text in texts:
        words = pair.words(text) if text else []
        numbers.extend(map(number.__getitem__, words))
        sizes.append(len(words))
    words = np.frombuffer(numbers, np.int64) if numbers else np.empty(0, np.int64)
    a_tokens, a_sizes, b_tokens, b_sizes, same = pair.encode(list(number))
    # Documents that one of the tokenizers spells differently have no tokens.
    owner = np.repeat(np.arange(len(texts)), sizes)
    good = np.bincount(owner[~same[words]], minlength=len(texts)) == 0
    words, owner = words[good[owner]], owner[good[owner]]
    word_from = np.searchsorted(owner, np.arange(len(texts) + 1))
    a, a_from = _gather(a_tokens, a_sizes, words)
    b, b_from = _gather(b_tokens, b_sizes, words)

    parts = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(a_from[:-1] // LANE, prepend=-1))
    lanes = np.append(parts, len(words))
    a_cuts, b_cuts = merge_in_lockstep(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]), a_from[lanes], b_from[lanes])
    a_from, b_from = a_from[word_from], b_from[word_from]
    n_links = _between(a_cuts, a_from)

    # Groups as text: each group's tokens of A stand before its tokens of B.
    a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_last[a_cuts] = b_last[b_cuts] = 1
    a_place = np.arange(len(a)) + np.concatenate([[0], b_cuts + 1])[np.cumsum(a_last) - a_last]
    b_place = np.arange(len(b)) + (a_cuts + 1)[np.cumsum(b_last) - b_last]
    codes = np.empty(len(a) + len(b), np.int64)
    codes[a_place] = a + a_last * len(pair.a_bytes)
    codes[b_place] = b + b_last * len(pair.b_bytes) + pair.b_at
    letters = pair.written[codes].view(np.uint8)
    ends = np.concatenate([[0], np.cumsum(pair.written_sizes[codes])])[a_from + b_from]
    letters = letters[letters != 0].tobytes()
    groups = [letters[lo : max(hi - 1, lo)].decode() for lo, hi in zip(ends, ends[1:])]

    # Links as places in the block's list of pairs, the most frequent first.
    ended = a[a_cuts] << 32 | b[b_cuts]
    pairs, n = np.unique(ended, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_links)]).astype(np.int32)), pa.array(rank[np.searchsorted(pairs, ended)]))
    return {"n_a": np.diff(a_from), "n_b": np.diff(b_from), "groups": pa.array(groups, pa.string()), "links": links,
            "pairs": (pairs[order], n[order])}


def align(docs: DataFrame, byte_tokenizer: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens by both tokenizers, in groups that end at the same byte.

    ``byte_tokenizer`` is the JSON of a byte-level tokenizer (A), ``piece_model`` the content of a
    SentencePiece model (B), which puts a blank before each text; A gets the same blank. Returns

    - ``doc_id, n_a, n_b, n_groups``: identifier and numbers of tokens and groups;
    - ``groups``: numbers of A's and B's tokens, as in ``a1,a2|b1;a3|b2,b3``;
    - ``links``: for the pair of tokens that ends each group, its place in the block's ``pairs``;
    - ``block``, and on one row of each block its ``pairs`` with how often they are linked there.

    Texts that are null, empty or spelled differently by one of the tokenizers have no tokens.
    """
    names = ["doc_id", "block", "n_a", "n_b", "n_groups", "groups", "links", "pairs"]
    pairs_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, first = TokenizerPair(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
        for i, batch in enumerate(text_batches(batches, BATCH_BYTES)):
            found = align_texts([t or "" for t in batch["text"].to_pylist()], pair)
            codes, n = found["pairs"]
            listed = pa.StructArray.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array((codes & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], fields=list(pairs_type.value_type))
            rows = len(batch)
            on_last = pa.ListArray.from_arrays(pa.array([None] * (rows - 1) + [0, len(n)], pa.int32()), listed)
            yield pa.record_batch([batch["doc_id"], pa.array(np.full(rows, first + i)), pa.array(found["n_a"]), pa.array(found["n_b"]),
                                   pc.list_value_length(found["links"]).cast(pa.int64()), found["groups"], found["links"], on_last], names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, block long, n_a long, n_b long, n_groups long, groups string, links array<int>, pairs array<struct<a:int,b:int,n:long>>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with how common its links are, in place of the columns ``block, links, pairs``.

    The count of a link is how many links of the whole corpus join the same two tokens.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is the number of links
    whose token of B is linked with no token of A more often. ``aligned`` is read twice, so
    it should be a written table.
    """
    pairs = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = pairs.join(totals, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "total", "best")
    rows = aligned.drop("pairs")
    kept = [f for f in rows.schema.fields if f.name not in ("block", "links")]
    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        place = counts["place"].to_numpy()
        total, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        total[place], best[place] = counts["total"].to_numpy(), counts["best"].to_numpy()
        links = docs["links"].combine_chunks()
        at, ends = links.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(column[at])])[ends]) for column in (best, total)]
        out = docs.select([f.name for f in kept])
        return out.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(look_up, schema)
