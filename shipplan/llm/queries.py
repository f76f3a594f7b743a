"""The corpus operators applied to a folder of tables, with the settings used in production.

Each function takes the session and the folder that holds ``documents.parquet`` or
``embeddings.parquet`` and returns one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipplan.llm import language_id, piece_encoding, quality, token_alignment
from shipplan.llm.exact_dedup import exact_duplicates
from shipplan.llm.license_scan import license_summary, scan_licenses
from shipplan.llm.near_dedup import near_duplicates
from shipplan.llm.private_data import find_private_data, private_data_summary
from shipplan.llm.repeated_passages import remove_repeats
from shipplan.llm.source_mixing import mix_sources
from shipplan.llm.tables import read_corpus, written
from shipplan.llm.vector_dedup import near_duplicate_vectors

#: Sources take these weights in turn; the mix has this share of all words.
MIX_WEIGHTS, MIX_SHARE = [3, 1, 2], 1.5
#: From this probability on a document counts as good.
LEAST_QUALITY = 0.3


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model in ``path``, by default that in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def byte_tokenizer(path: str | None = None) -> str:
    """The byte-level tokenizer in ``path``, by default that in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    return private_data_summary(find_private_data(read_corpus(spark, root, "documents")))


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each document's vocabulary pieces, and the digest of the text decoded from them."""
    decoded = piece_encoding.encode(read_corpus(spark, root, "documents"), piece_model(model_path), decoded=True)
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("text_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that never saw a fifth of them."""
    docs = read_corpus(spark, root, "documents")
    model = language_id.train(docs.where(~language_id.held_out()))
    found = docs.select("doc_id", language_id.held_out().alias("held_out"), language_id.language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices per document."""
    return license_summary(scan_licenses(read_corpus(spark, root, "documents")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more that repeat earlier text."""
    cut = remove_repeats(read_corpus(spark, root, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_corpus(spark, root, "documents"), width=2, threshold=0.8)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    mix = mix_sources(read_corpus(spark, root, "documents"), weights=MIX_WEIGHTS, share=MIX_SHARE)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical texts; the newest document of each stays."""
    return exact_duplicates(read_corpus(spark, root, "documents"), keep="largest")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.93 or more among equal labels."""
    return near_duplicate_vectors(read_corpus(spark, root, "embeddings"), threshold=0.93)


def aligned_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece tokenizer match in each document."""
    aligned = token_alignment.align(read_corpus(spark, root, "documents"), byte_tokenizer(tokenizer_path), piece_model(model_path))
    # Only the digest of the groups is stored; texts without tokens have none.
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.with_link_counts(written(aligned.withColumn("groups", digest), "aligned-tokens"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, by a model that never saw a fifth of the labels."""
    stats = written(quality.with_statistics(read_corpus(spark, root, "documents")), "document-statistics")
    labels = read_corpus(spark, root, "labels")
    model = quality.train(stats, labels.where(~language_id.held_out()))
    scored = stats.select("doc_id", language_id.held_out().alias("held_out"), quality.score_column(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))
