"""Conversations as training text, with the model's own words marked for the loss."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.templates import compile_template, unescape

#: Marks turns with control strings, which start with "<"; escaped texts hold none.
TURNS = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}\n"
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}'
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
#: Pieces per batch of output.
ROWS = 2000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    chunk = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == ROWS:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)
            chunk = []
    if chunk:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id, part, text, in_loss``: the pieces of every formatted conversation in order.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by number (null first);
    equal numbers by role and text. Null roles and texts count as empty. The pieces of a
    conversation, joined by ``part``, are its training text; those ``in_loss`` are what the
    model learns to write. A conversation may be far larger than memory: its turns are
    read, rendered and handed on one by one.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("in_loss", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def pieces() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
                said = ({"turn": turn, "role": role or "", "text": text or ""} for _, turn, role, text in rows)
                for part, (text, in_loss) in enumerate(render(turns=said)):
                    yield conv, part, text, in_loss

        return _in_batches(pieces(), schema)

    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(run, "conv_id long, part long, text string, in_loss boolean")


def _turn_texts(pieces: Iterator[tuple[str, bool]]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in text formatted with ``TURNS``."""
    kept: list[str] = []
    for text, _ in pieces:
        while "</turn>\n" in text:
            end, _, text = text.partition("</turn>\n")
            role, _, said = "".join([*kept, end]).removeprefix("<turn>").partition("\n")
            yield unescape(role), unescape(said)
            kept = []
        kept.append(text)


def conversation_summary(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what each conversation formatted with ``TURNS`` reads back as.

    ``turns_sha256`` covers role and text of every turn, a line feed after each,
    ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(conv: int, pieces: Iterator[tuple]) -> tuple:
        loss, learnt, written = hashlib.sha256(), 0, 0

        def counted() -> Iterator[tuple[str, bool]]:
            nonlocal learnt, written
            for _, _, text, in_loss in pieces:
                written += len(text)
                if in_loss:
                    loss.update((plain := unescape(text)).encode())
                    learnt += len(plain)
                yield text, in_loss

        turns, n = hashlib.sha256(), 0
        for role, text in _turn_texts(counted()):
            turns.update(f"{role}\n{text}\n".encode())
            n += 1
        return conv, n, turns.hexdigest(), learnt, loss.hexdigest(), written

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches((read(conv, rows) for conv, rows in groupby(_rows(batches), key=lambda row: row[0])), schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
