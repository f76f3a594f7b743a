"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Each source gets a target number of words. A target above the source's size is met
by whole copies of every document first; the rest is a sample without replacement
whose documents are ranked by their random odds divided by their inclusion odds and
taken in that order until the words are reached. Inclusion odds grow with a document's
length. The random numbers are hashes, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipplan.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``src, source_size, target`` per source of ``sizes`` (``src, source, size``).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by weight. A target stops at ``most`` times its
    source's size and the excess goes to the other sources by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("fill", "src")
    sources = (
        sizes.groupBy("src", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
    )
    # Sources fill up in the order of cap / weight. "level" is the words per unit of
    # weight if all before this source are full; the first source above it sets it.
    every = Window.partitionBy()
    levelled = (
        sources.withColumn("words", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("before", F.sum("cap").over(full_first) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(full_first) + F.col("weight"))
        .withColumn("level", (F.col("words") - F.col("before")) / F.col("open"))
        .withColumn("water", F.min_by(F.when(F.col("fill") > F.col("level"), F.col("level")),
                                      F.when(F.col("fill") > F.col("level"), F.col("fill"))).over(every))
    )
    target = F.least(F.col("cap"), F.coalesce(F.col("water") * F.col("weight"), F.col("cap")))
    return levelled.select("src", "source_size", target.alias("target"))


def _uniform(key: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends only on ``key`` and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)


def _drawn(docs: DataFrame, text_col: str, source_col: str, draw: Column, seed: int) -> dict[str, Column]:
    """Source, number of words and rank of each document.

    The rank is the document's random odds divided by its inclusion odds, which grow with the
    square root of its length. What all documents of a source have in common is left out, as
    it doesn't change their order.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    u = _uniform(draw, seed)
    return {
        "src": F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("null")),
        "source": F.col(source_col),
        "size": size,
        "rank": u / (1 - u) / F.sqrt(size + 1),
    }


def _cutoffs(rows: DataFrame, targets: DataFrame, cells: int) -> DataFrame:
    """``src, source_size, target, whole, longest, last``: what each source takes.

    Every document is taken ``whole`` times, and once more if it has at most ``longest`` words
    and ranks no later than ``last``. The words up to each rank are added up over ``cells``
    parts of the ranking per unit of its logarithm; only the part in which the total reaches
    the source's words is put in order.
    """
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.withColumn("whole", F.floor(times)).withColumn("words", (times - F.floor(times)) * F.col("source_size"))
    rows = rows.join(plan.select("src", "words"), "src")
    shorter = rows.groupBy("src").agg(F.sum(F.when(F.col("size") <= F.col("words"), F.col("size")).otherwise(0)).alias("shorter"))
    longest = F.col("words") * F.when(F.col("shorter") >= F.col("words"), 1).otherwise(2)
    plan = written(plan.join(shorter, "src").withColumn("longest", longest), "source-words")
    rows = rows.join(plan.select("src", "longest"), "src").where("words > 0 and size <= longest").withColumn("cell", F.floor(F.ln("rank") * cells))
    totals = rows.groupBy("src", "words", "cell").agg(F.sum("size").alias("cell_size"), F.max("rank").alias("last"))
    totals = totals.withColumn("until", F.sum("cell_size").over(Window.partitionBy("src").orderBy("cell")))
    before = written(totals.withColumn("before", F.col("until") - F.col("cell_size")).where("before <= words"), "mix-parts")
    crossed = before.where("until > words").select("src", "cell", "before")
    order = Window.partitionBy("src", "cell").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    inside = rows.join(crossed, ["src", "cell"]).withColumn("reached", reached).where("reached <= words").select("src", "rank")
    last = before.where("until <= words").select("src", F.col("last").alias("rank")).union(inside).groupBy("src").agg(F.max("rank").alias("last"))
    return plan.join(last, "src", "left").select("src", "source_size", "target", "whole", "longest", "last")


def mix_copies(
    docs: DataFrame,
    text_col: str = "text",
    source_col: str = "source",
    *,
    draw: Column,
    weights: list[float],
    share: float,
    most: float = 2.0,
    seed: int = 17,
    cells: int = 1024,
) -> DataFrame:
    """``row, size, source_size, target, copies`` for every document, ``row`` holding all its columns.

    ``size`` counts the words of the text (null: 0) and ``copies`` says how often the mix holds
    the document. The words taken from a source differ from its target by at most half of one
    document. Of two documents, the longer one is likelier to be drawn, by the square root of
    their lengths. Documents longer than all words to be drawn are set aside, so that shorter
    ones are drawn instead; where the shorter ones are too few, only those of more than twice
    that length are. Null is a source of its own. Documents without words are taken as the
    sample finds them; where all documents are empty all targets are 0.

    The random number of a document depends on ``draw``; rows with equal values and lengths are
    taken or left together. Each document is decided on by itself, from one row per source,
    so texts are not shuffled.
    """
    columns = _drawn(docs, text_col, source_col, draw, seed)
    rows = written(docs.select(*[c.alias(name) for name, c in columns.items()]), "source-sizes")
    plan = written(_cutoffs(rows, written(source_targets(rows, weights, share, most), "source-targets"), cells), "source-cutoffs")
    marked = docs.select(F.struct("*").alias("row"), *[columns[name].alias(name) for name in ("src", "size", "rank")])
    more = (F.col("size") <= F.col("longest")) & (F.col("rank") <= F.col("last"))
    return marked.join(plan, "src").select(
        "row", "size", "source_size", "target", (F.col("whole") + F.when(more, 1).otherwise(0)).alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every document.

    The draw depends on the identifiers. ``taken`` is ``copies * size``; all else, and the
    ``settings``, are as in ``mix_copies``.
    """
    mix = mix_copies(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source")), draw=F.col("doc_id"), **settings)
    return mix.select("row.doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
