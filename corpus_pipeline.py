"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipplan.llm import language_id
from shipplan.llm.exact_dedup import exact_duplicates
from shipplan.llm.near_dedup import near_duplicates
from shipplan.llm.piece_encoding import encode
from shipplan.llm.queries import MIX_SHARE, MIX_WEIGHTS, piece_model
from shipplan.llm.source_mixing import mix_copies
from shipplan.llm.tables import read_corpus, small_batches, written

#: Below this probability no language stands out, as in tables of numbers or noise.
LEAST_SCORE = 0.3


#: The key of a row within a stage. Identifiers of documents may repeat or be null.
ROW = "row_key"


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a key of their own: their place in the Parquet files that they are read from.

    The texts are not written for it, unless ``docs`` comes from elsewhere. Files are told apart
    by a 64-bit hash of their path, so even among a million files two keys are hardly ever equal.
    """
    try:
        return docs.withColumn(ROW, F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index")))
    except AnalysisException:
        return _numbered(written(docs, "rows"))


def _one_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group (``row_key, group``) the row with the smallest identifier; null comes last.

    Only the keys of rows that go are stored. While they are few enough, Spark sends them to
    the texts instead of sorting both.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(ROW).alias("row"))
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("group").agg(F.min(order).alias("first"))
    gone = groups.select(ROW).join(first.select(F.col("first.row").alias(ROW)), ROW, "left_anti")
    return rows.join(written(gone, "copies"), ROW, "left_anti").drop(ROW)


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages; those without any letter go.

    Without any labelled document to learn from, all texts with a letter stay.
    """
    small_batches(spark)
    model = language_id.train(docs.where(~language_id.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_column(F.col("text"), model)
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_SCORE))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    rows = _numbered(docs)
    found = written(exact_duplicates(rows, ROW).select("doc_id", "keep_id"), "exact-copies")
    return _one_of_each(rows, found.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    small_batches(spark)
    rows = _numbered(docs)
    found = written(near_duplicates(rows, ROW).select("doc_id", "component_id"), "near-copies")
    return _one_of_each(rows, found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    mix = mix_copies(docs, draw=F.xxhash64("doc_id", "text"), weights=MIX_WEIGHTS, share=MIX_SHARE)
    return mix.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document of the mix as numbers of vocabulary pieces."""
    small_batches(spark)
    return encode(docs, piece_model())


STAGES = [
    ("language", in_a_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
