"""Token alignment and text quality over small rows made up for the tests."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipplan.llm import quality, token_alignment
from shipplan.llm.queries import byte_tokenizer, piece_model
from shipplan.llm.tables import written

ODD = [None, "", " ", "  ", "a ", " a", "\n", "a \n b", "a\n  b\t c  ", "\x00", "é", "😀 x", "▁mark", "ok ▁mark", "a" * 5000, "日本語 のテキスト", "<s> <|endoftext|> <0x0A>", "it's 'll x'll"]


def docs_of(spark, texts):
    """Documents numbered from 0, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, groups string, block int")


def plain_alignment(texts):
    """Tokens of both libraries for each whole text, cut where tokens of both end."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    a_lib = tokenizers.Tokenizer.from_str(byte_tokenizer())
    a_lib.encode_special_tokens = True
    b_lib = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    pair = token_alignment.TokenizerPair(byte_tokenizer(), piece_model())
    out = []
    for text in texts:
        a = a_lib.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_lib.encode(text) if text else []
        spelled = [[pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]]
        if not text or not b"".join(spelled[0]) == (" " + text).encode() == b"".join(spelled[1]):
            a, b, spelled = [], [], [[], []]
        ends = [dict(zip(accumulate(map(len, s)), range(1, len(s) + 1))) for s in spelled]
        cuts = [(0, 0)] + [(ends[0][e], ends[1][e]) for e in ends[0] if e in ends[1]]
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        out.append((len(a), len(b), groups))
    return out


def test_alignment_equals_plain_search(spark, monkeypatch):
    r = random.Random(3)
    words = ["".join(r.choices("aeinrst.-é日'7", k=r.randint(1, 9))) for _ in range(60)]
    texts = ODD + ["".join(r.choice(words) + r.choice(["", " ", " ", "  ", "\n", " \n"]) for _ in range(r.randint(1, 80))) for _ in range(150)]
    want = plain_alignment(texts)
    counts = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    # Small sizes make many blocks, parts of documents and joined texts.
    for name, value in (("BATCH_BYTES", 2000), ("LANE", 7), ("JOINED", 100)):
        monkeypatch.setattr(token_alignment, name, value)
    aligned = written(token_alignment.align(docs_of(spark, texts).repartition(3), byte_tokenizer(), piece_model()), "aligned")
    rows = token_alignment.with_link_counts(aligned).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        n_a, n_b, groups = want[row.doc_id]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        links = [(a[-1], b[-1]) for a, b in groups]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, len(groups), text), texts[row.doc_id]
        assert row.count_sum == sum(counts[k] for k in links)
        assert row.n_best == sum(counts[k] == highest[k[1]] for k in links)


def test_alignment_of_no_documents(spark):
    aligned = written(token_alignment.align(docs_of(spark, []), byte_tokenizer(), piece_model()), "aligned")
    assert token_alignment.with_link_counts(aligned).count() == 0


def made_up_texts():
    """Plain prose, and the same kind of text shouted, stuttered or full of symbols."""
    r = random.Random(5)
    words = ["".join(r.choices("abdefgiklmnoprstu", k=r.randint(2, 8))) for _ in range(300)]

    def prose():
        return ". ".join(" ".join(r.choices(words, k=r.randint(5, 14))).capitalize() for _ in range(r.randint(2, 15)))

    poor = [lambda: prose().upper(), lambda: " ".join(w for w in r.choices(words, k=9) for _ in range(8)), lambda: prose().replace(" ", " ### ")]
    return [(prose(), 1) if i % 3 else (poor[i // 3 % 3](), 0) for i in range(600)]


def test_quality_of_texts_never_seen(spark):
    texts = made_up_texts()
    docs = docs_of(spark, [t for t, _ in texts] + ODD)
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)] + [(3, None), (None, 1), (10**6, 0)], "doc_id long, quality int")
    stats = written(quality.with_statistics(docs), "stats")
    model = quality.train(stats, labels.where("doc_id % 2 = 0 or doc_id is null"))
    scores = {r.doc_id: r.score for r in stats.select("doc_id", quality.score_column(F.col("stats"), model).alias("score")).collect()}
    assert len(scores) == len(texts) + len(ODD)
    assert all(0 <= s <= 1 for s in scores.values())
    unseen = range(1, len(texts), 2)
    assert np.mean([(scores[i] >= 0.3) == texts[i][1] for i in unseen]) > 0.98


def test_quality_equals_the_density_formula():
    r = np.random.default_rng(2)
    n = len(quality.STATISTICS)
    samples = [r.normal(size=(200, n)) @ r.normal(size=(n, n)) + k for k in range(2)]
    model = quality.fit(np.array([200, 200]), np.array([x.mean(0) for x in samples]), np.array([np.cov(x.T, bias=True) for x in samples]))
    scale = np.concatenate(samples).std(0)
    covariances = [np.cov((x / scale).T, bias=True) for x in samples]
    both, logs = sum(covariances) / 2, []
    for x, own in zip(samples, covariances):
        s = (1 - quality.POOLED) * own + quality.POOLED * both
        s = (1 - quality.SPHERE) * s + quality.SPHERE * np.trace(s) / n * np.eye(n)
        d = (samples[0] - x.mean(0)) / scale
        logs.append(-np.einsum("ij,jk,ik->i", d, np.linalg.inv(s), d) / 2 - np.linalg.slogdet(s)[1] / 2)
    assert np.allclose(model.score(samples[0]), 1 / (1 + np.exp(logs[0] - logs[1])))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 1.0), ([(0, 0)], 0.0)])
def test_quality_without_two_labels(spark, labels, score):
    stats = quality.with_statistics(docs_of(spark, ["a", "b", None]))
    model = quality.train(stats, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r[0] for r in stats.select(quality.score_column(F.col("stats"), model)).collect()} == {score}
