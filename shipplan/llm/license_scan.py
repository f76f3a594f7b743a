"""License notices in documents, found by ordered signature rules.

Texts without any rule's keyword are passed over after one search. On the others,
each rule whose keyword occurs gives the places where its pattern matches; a match
that lies within a stronger one is dropped. Everything is built-in SQL
functions over one row at a time, so the scan needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipplan.llm.license_rules import rules

# What separates words, before lower-casing: ASCII other than letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Stands before a word at which a match begins; texts cut into words don't hold it.
MARK = "\x00"

# Phrases that always count as a license notice, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _n_words(padded: Column) -> Column:
    """Words in a text in which every word has one blank before it and one follows the last."""
    return F.length(padded) - F.length(F.replace(padded, F.lit(" "), F.lit(""))) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once for the row however often it is used."""
    return F.transform(F.array(value), use)[0]


def _places(words: Column, pattern: Column) -> Column:
    """Array of ``(first, last)``, the word numbers of every match of ``pattern``.

    One pass marks the words at which a match begins, another reads the matches; so the
    work grows with the text, not with the text times its matches.
    """
    match = F.concat(F.lit("(?<= )(?=("), pattern, F.lit(") )"))
    firsts = lambda marked: F.filter(
        F.transform(F.split(marked, " "), lambda word, i: F.when(F.startswith(word, F.lit(MARK)), i - 1)), F.isnotnull
    )
    places = lambda marked: F.zip_with(
        firsts(marked),
        F.regexp_extract_all(words, match, F.lit(1)),
        lambda first, found: F.struct(
            first.cast("long").alias("first"), (first + F.regexp_count(found, F.lit(" "))).cast("long").alias("last")
        ),
    )
    return _let(
        F.regexp_replace(words, match, F.lit(MARK)),
        lambda marked: F.when(F.contains(marked, F.lit(MARK)), places(marked)).otherwise(
            F.array().cast("array<struct<first:bigint,last:bigint>>")
        ),
    )


def _unsuppressed(found: Column) -> Column:
    """The matches that lie within no stronger one, each once, by their first word.

    A match is stronger by its priority, then by its length. Words are dealt into stretches as
    long as the longest match, so a match can only lie within one that begins in its own
    stretch or the one before; no other pairs are compared.
    """
    length = lambda x: x["last"] - x["first"]
    within = lambda x, y: (
        (y["first"] <= x["first"]) & (y["last"] >= x["last"])
        & ((y["priority"] > x["priority"]) | ((y["priority"] == x["priority"]) & (length(y) > length(x))))
    )

    def kept(ordered: Column, stretch: Column) -> Column:
        number = lambda i: F.floor(F.get(ordered, i)["first"] / stretch)
        begins = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (number(i) != number(i - 1)))
        stretches = _let(begins, lambda at: F.transform(
            at,
            lambda i, k: F.array_distinct(F.slice(ordered, i + 1, F.coalesce(F.get(at, k + 1), F.size(ordered)) - i)),
        ))
        return _let(stretches, lambda parts: F.flatten(F.transform(
            parts,
            lambda part, k: _let(
                F.concat(part, F.when(k > 0, F.get(parts, k - 1)).otherwise(F.slice(part, 1, 0))),
                lambda near: F.filter(part, lambda x: ~F.exists(near, lambda y: within(x, y))),
            ),
        )))

    return F.when(F.size(found) < 2, found).otherwise(_let(
        F.array_sort(found), lambda ordered: _let(F.array_max(F.transform(ordered, length)) + 1, lambda n: kept(ordered, n))
    ))


def _base_places(phrase: str, label: str) -> Column:
    return F.transform(
        _places(F.col("words"), F.lit(phrase)),
        lambda p: F.struct(p["first"].alias("first"), p["last"].alias("last"), F.lit(label).alias("label")),
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, base_places, detections`` for every document.

    Words are runs of ASCII letters, digits and characters outside ASCII, compared in
    lower case. ``base_places`` holds ``(first, last, label)`` for every place of a
    base phrase, ``detections`` holds ``(first, last, label, priority)`` for the rules'
    matches left after suppression; of equal matches with equal labels one is kept.
    Null and empty texts have no words and empty arrays.
    """
    table = rules()
    rule_array = F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(p).alias("priority"), F.lit(f" {k}").alias("keyword"), F.lit(r).alias("pattern"))
        for a, p, k, r in table
    ])
    keywords = sorted({k for _, _, k, _ in table})
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), NOT_WORD, " ")), F.lit(" ")).alias("words"),
    ).withColumn("words", F.when(F.col("words") == "  ", F.lit(" ")).otherwise(F.col("words")))
    words = words.select(
        "doc_id",
        _n_words(F.col("words")).cast("long").alias("n_words"),
        F.when(F.col("words").rlike(f"(?i) (?:{'|'.join(keywords)})"), F.lower("words")).alias("words"),
    )
    base = F.concat(*[_base_places(phrase, label) for phrase, label in BASE_PHRASES.items()])
    found = F.flatten(F.transform(
        F.filter(rule_array, lambda r: F.contains(F.col("words"), r["keyword"])),
        lambda r: F.transform(
            _places(F.col("words"), r["pattern"]),
            lambda p: F.struct(
                p["first"].alias("first"), p["last"].alias("last"), r["label"].alias("label"), r["priority"].alias("priority")
            ),
        ),
    ))
    nothing = "array<struct<first:bigint,last:bigint,label:string{}>>"
    out = words.select(
        "doc_id",
        "n_words",
        F.when(F.col("words").isNotNull(), base).otherwise(F.array().cast(nothing.format(""))).alias("base_places"),
        F.when(F.col("words").isNotNull(), found).otherwise(F.array().cast(nothing.format(",priority:int"))).alias("found"),
    )
    return out.select("doc_id", "n_words", "base_places", _unsuppressed(F.col("found")).alias("detections"))


def license_summary(scanned: DataFrame) -> DataFrame:
    """One line per scanned document: places of the base phrases, labels and a score.

    ``score`` is 0 without a finding and rises with the strongest evidence: 0.6 for a
    name, 0.8 for a name with its version, 0.95 for the wording of a notice.
    """
    firsts = F.transform("base_places", lambda p: p["first"])
    base = F.transform("base_places", lambda p: p["label"])
    strongest = F.array_max(F.transform("detections", lambda d: d["priority"]))
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base_places").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        text(base).alias("base_labels"),
        text(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.when(strongest == 4, 0.95).when(strongest >= 2, 0.8).when((strongest == 1) | (F.size("base_places") > 0), 0.6)
        .otherwise(0.0).alias("score"),
    )
