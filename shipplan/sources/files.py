"""Text sinks of the planning runs and their readers.

The demand file is tab-separated with a header line and no quoting; the carrier
report is comma-separated with a header. Both write a folder of part files by
default, so every executor writes its own share; ``single_file`` coalesces to
one part for consumers that need a single file, at the cost of one writer task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipplan.schemas import DEMAND_FILE, report_schema


#: Text options of the demand file: tabs, a header, no quotes, and NULL as an empty field.
DEMAND_TEXT = {
    "sep": "\t", "header": "true", "quote": "", "escapeQuotes": "false", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _writer(df: DataFrame, single_file: bool):
    return (df.coalesce(1) if single_file else df).write


def write_demand(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write the seven-column demand file to ``path`` as tab-separated text.

    The first line holds the column names, fields are never quoted and NULL is an
    empty field. An empty input still writes a header-only file. ``path`` must be
    new: a folder that exists is left as it is, and the write fails.
    """
    _writer(df, single_file).options(**DEMAND_TEXT).csv(path)


def read_demand_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a demand file back with day, month and year kept as text."""
    return (
        spark.read.schema(DEMAND_FILE)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def with_row_number(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Add a zero-based ``row_number`` without pulling the rows into one partition.

    The input is checkpointed so that its partitions are fixed; each row then gets
    its partition's offset (from per-partition counts, one row per partition, a
    size bounded by the partition count) plus its position in the partition.
    """
    from shipplan.session import shared_dir

    shared_dir(spark)
    fixed = df.checkpoint(eager=True)
    ids = fixed.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        ids.join(F.broadcast(offsets), "_part")
        .withColumn("row_number", (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_id", "_part", "_pos", "_offset")
    )


def write_report(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    legacy: bool = False,
) -> None:
    """Write the carrier report as CSV with a header; NULL cells are empty fields.

    With ``legacy`` the layout of the hand-made report is kept: a first column
    with an empty name holding a zero-based row number, and a blank in front of
    each cut-off time.
    """
    out = df
    if legacy:
        spark = df.sparkSession
        out = with_row_number(df.withColumn("cpt_time", F.concat(F.lit(" "), F.col("cpt_time"))), spark)
        out = out.select(F.col("row_number").alias(""), *[c for c in df.columns])
    (
        _writer(out, single_file)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_file(
    spark: SparkSession, path: str, day_columns: list[str], *, legacy: bool = False
) -> DataFrame:
    """Read a carrier report back without trimming blanks."""
    return (
        spark.read.schema(report_schema(day_columns, row_number=legacy))
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
