"""Language identification with a sparse linear model over character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters. A multinomial
logistic regression is trained on them with the follow-the-regularised-leader rule, whose
elastic-net penalty leaves most weights at zero, and a temperature fitted on texts kept
aside turns its scores into calibrated probabilities.

Document frequencies count every labelled training document of the corpus. The model itself
is fitted on a sample of about ``PER_LANGUAGE`` documents of each language, whatever the size
of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of hashed character n-grams, and the longest n-gram.
BUCKETS, LONGEST = 1 << 14, 3
#: Labelled documents per language that the model is fitted on, every fifth for calibration.
PER_LANGUAGE = 400
#: Passes over the sample; learning rate, its smoothing and the two penalties.
PASSES, RATE, SMOOTHING, L1, L2 = 4, 0.5, 1.0, 0.02, 0.1
#: Prediction for texts without any letter.
UNDETERMINED = "und"
#: Characters hashed at once.
PIECE = 1 << 20

_FACTORS = [np.uint32(f) for f in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur in the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), PIECE):
        piece = codes[at : at + PIECE + LONGEST - 1]
        h = np.zeros(len(piece), np.uint32)
        for n in range(min(LONGEST, len(piece))):
            h = (h[: len(piece) - n] ^ piece[n:]) * _FACTORS[n]
            h ^= h >> np.uint32(15)
            own = h if at + PIECE >= len(codes) else h[:PIECE]
            counts += np.bincount(own & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``weights`` per bucket and language (the last row is the intercept), and what scales its scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax((features @ self.weights[:-1] + self.weights[-1]) / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 where no letter occurs."""
        if text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if not self.languages:
            return UNDETERMINED, 0.0
        p = self.probabilities(tf_idf(ngram_counts(text), self.idf))
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts) * idf
    return x / max(np.sqrt(x @ x), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[int], n_languages: int) -> np.ndarray:
    """Weights after ``PASSES`` passes over sparse rows ``(buckets, values)``."""
    shape = (BUCKETS + 1, n_languages)
    z, squares = np.zeros(shape), np.zeros(shape)

    def weights(rows) -> np.ndarray:
        return np.where(
            np.abs(z[rows]) <= L1, 0.0,
            (np.sign(z[rows]) * L1 - z[rows]) / ((SMOOTHING + np.sqrt(squares[rows])) / RATE + L2),
        )

    order = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in order.permutation(len(features)):
            rows, values = features[i]
            rows, values = np.append(rows, BUCKETS), np.append(values, 1.0)
            w = weights(rows)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            g = values[:, None] * error
            now = squares[rows] + g * g
            z[rows] += g - (np.sqrt(now) - np.sqrt(squares[rows])) / RATE * w
            squares[rows] = now
    return weights(slice(None))


def _fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels most likely."""
    grid = np.geomspace(0.02, 20, 200)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many of its texts each bucket occurs."""
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            seen += ngram_counts(text.as_py()) > 0
    yield pa.record_batch({"bucket": np.arange(BUCKETS), "df": seen})


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [ngram_counts(t) for t in batch["text"].to_pylist()]
        rows = [np.flatnonzero(c) for c in counts]
        yield pa.record_batch({
            "u": batch["u"],
            "lang": batch["lang"],
            "buckets": pa.array([r.astype(np.int32) for r in rows], pa.list_(pa.int32())),
            "counts": pa.array([c[r].astype(np.int32) for c, r in zip(counts, rows)], pa.list_(pa.int32())),
        })


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages in ``lang_col``, from rows with both a text and a language.

    The sample takes documents by a hash of their identifier, from each language as many
    as make ``PER_LANGUAGE`` on average. Without any labelled row the model knows no
    language and predicts ``und``.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        ((F.xxhash64(id_col) / float(1 << 64)) + 0.5).alias("u"),
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS + 1, 0)))
    df = rows.select("text").mapInArrow(_document_frequencies, "bucket long, df long").groupBy("bucket").agg(F.sum("df").alias("df"))
    df = df.toArrow().sort_by("bucket")["df"].to_numpy()
    idf = np.log((1 + sum(sizes.values())) / (1 + df)) + 0.1
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, PER_LANGUAGE / n)])
    sample = (
        rows.where(F.col("u") < F.element_at(share, F.col("lang")))
        .limit(2 * PER_LANGUAGE * len(languages))
        .mapInArrow(_sparse_counts, "u double, lang string, buckets array<int>, counts array<int>")
        .toArrow().sort_by("u")
    )
    features, labels = [], [languages.index(lang) for lang in sample["lang"].to_pylist()]
    for buckets, counts in ((b.values.to_numpy(), c.values.to_numpy()) for b, c in zip(sample["buckets"], sample["counts"])):
        x = np.sqrt(counts) * idf[buckets]
        features.append((buckets, x / max(np.sqrt(x @ x), 1e-12)))
    aside = set(range(0, len(features), 5)) if len(features) >= 10 * len(languages) else set()
    kept = [i for i in range(len(features)) if i not in aside]
    model = LanguageModel(languages, idf, fit([features[i] for i in kept], [labels[i] for i in kept], len(languages)))
    if aside:
        scores = np.array([x @ model.weights[b] + model.weights[-1] for b, x in (features[i] for i in sorted(aside))])
        model.temperature = _fit_temperature(scores, np.array([labels[i] for i in sorted(aside)]))
    return model


def language_column(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a column of texts."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
        )

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its whole text alone.

    Null texts and texts without a letter get ``und`` and a score of 0.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), language_column(F.col(text_col), model).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0
