"""Quality of texts by a regularised quadratic discriminant over document statistics.

Every text is summed up in ten transformed statistics: its length, its mix of characters and
how much it repeats. Good and poor texts each get a mean and a covariance of these, shrunk
towards what both have in common, because poor texts come in many kinds and spread widely.
The score of a text is the probability that follows from the difference of its two log
densities, whose Mahalanobis distances come from Cholesky factors worked out once.

Means and covariances are aggregates over all labelled rows; no sample is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the covariance taken from both classes together, and from a sphere.
POOLED, SPHERE = 0.3, 0.001
#: The statistics of a text, in order.
STATISTICS = ["words", "word_length", "upper_case", "digits", "symbols", "punctuation", "repeated_words", "stutter", "line_length", "repeated_lines"]

_SYMBOL, _UPPER, _LETTER, _DIGIT, _MARK, _SPACE = range(6)


@cache
def _kinds() -> np.ndarray:
    """The kind of each character; all beyond the alphabets with two cases count as letters."""
    kinds = np.full(0x110000, _LETTER, np.uint8)
    for code in range(0x3000):
        c = chr(code)
        kinds[code] = (_UPPER if c.isupper() else _LETTER if c.isalpha() else _DIGIT if c.isdigit()
                       else _MARK if c in ".,;:'\"-()?" else _SPACE if c.isspace() else _SYMBOL)
    return kinds


def statistics(text: str) -> list[float]:
    """The transformed statistics of a whole text; shares are 0 where there is nothing to share."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = np.bincount(_kinds()[codes], minlength=6)
    words, lines = text.split(), text.split("\n")
    letters, n_chars, n_words = kinds[_UPPER] + kinds[_LETTER], max(len(codes), 1), max(len(words), 1)
    stutter = sum(map(str.__eq__, words[1:], words))
    return [
        np.log1p(len(words)), np.log1p(letters / n_words), np.sqrt(kinds[_UPPER] / max(letters, 1)), np.sqrt(kinds[_DIGIT] / n_chars),
        np.sqrt(kinds[_SYMBOL] / n_chars), np.sqrt(kinds[_MARK] / n_chars), np.log1p(len(words)) - np.log1p(len(set(words))),
        np.sqrt(stutter / n_words), np.log1p(len(codes) / len(lines)), 1 - len(set(lines)) / len(lines),
    ]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, stats`` for every document; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "stats": pa.array(stats, pa.list_(pa.float64()))})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Scaling of the statistics and, for poor and good texts, mean, inverse Cholesky factor and offset.

    Without rows of both labels there are no ``classes`` and all texts score ``share``.
    """

    centre: np.ndarray
    scale: np.ndarray
    classes: list[tuple[np.ndarray, np.ndarray, float]]
    share: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of each row of ``stats`` to be of good quality."""
        if not self.classes:
            return np.full(len(stats), self.share)
        z = (stats - self.centre) / self.scale
        poor, good = (offset - (((z - mean) @ whiten.T) ** 2).sum(1) / 2 for mean, whiten, offset in self.classes)
        return 1 / (1 + np.exp(np.clip(poor - good, -700, 700)))


def fit(counts: np.ndarray, means: np.ndarray, covariances: np.ndarray) -> QualityModel:
    """The model from number, mean and covariance of the statistics of poor and of good texts."""
    shares = counts / counts.sum()
    centre = shares @ means
    spread = np.tensordot(shares, covariances + (means - centre)[:, :, None] * (means - centre)[:, None, :], 1)
    scale = np.sqrt(np.diag(spread))
    scale = np.where(scale > 1e-9, scale, 1.0)
    covariances = covariances / np.outer(scale, scale)
    both = covariances.mean(0)
    classes = []
    for share, mean, own in zip(shares, means, covariances):
        shrunk = (1 - POOLED) * own + POOLED * both
        sphere = max(np.trace(shrunk) / len(shrunk), 1e-3) * np.eye(len(shrunk))
        factor = np.linalg.cholesky((1 - SPHERE) * shrunk + SPHERE * sphere)
        classes.append(((mean - centre) / scale, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum())))
    return QualityModel(centre, scale, classes, float(shares[1]))


def train(stats: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel:
    """A model from the statistics of all documents that ``labels`` (``doc_id``, 0 or 1) marks.

    Null labels are left out. A document marked twice counts twice.
    """
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("int").alias("label"))
    rows = stats.join(known, "doc_id").select("label", *[F.col("stats")[i].alias(f"s{i}") for i in range(n)])
    found = {r["label"]: r for r in rows.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.avg(f"s{i}") for i in range(n)]).alias("means"),
        F.array(*[F.covar_pop(f"s{i}", f"s{j}") for i, j in pairs]).alias("covariances"),
    ).collect()}
    if len(found) < 2:
        return QualityModel(np.zeros(n), np.ones(n), [], float(next(iter(found), 0.5)))
    covariances = np.zeros((2, n, n))
    for label in (0, 1):
        for (i, j), value in zip(pairs, found[label]["covariances"]):
            covariances[label, i, j] = covariances[label, j, i] = value
    return fit(np.array([found[k]["n"] for k in (0, 1)]), np.array([found[k]["means"] for k in (0, 1)]), covariances)


def score_column(stats: Column, model: QualityModel) -> Column:
    """The probability of good quality for a column of statistics."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(STATISTICS))), pa.float64())

    return score(stats)
