"""The carrier report of one plan run, kept current while plan rows arrive.

The aggregation state (one row per carrier, sort code and cut-off time) lives
in the checkpoint. In update mode each micro-batch emits only the report rows it
changed; they are appended under the batch id, and the current report takes
each key's row from its latest batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipplan.functions import cutoff_time, day_column_name
from shipplan.operators.report import REPORT_KEYS, day_sum, run_rows


def report_updates(plan: DataFrame, *, title: str, scenario: str, days: list[date]) -> DataFrame:
    rows = run_rows(plan, title=title, scenario=scenario)
    day = F.to_date("cpt_datetime")
    return rows.groupBy("carrier", "sort_code", cutoff_time().alias("cpt_time")).agg(
        *[day_sum(day, d).alias(day_column_name(d)) for d in days]
    )


def start_report(plan: DataFrame, *, title: str, scenario: str, days: list[date], path: str, checkpoint: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return (
        report_updates(plan, title=title, scenario=scenario, days=days)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .start()
    )


def read_report(spark: SparkSession, path: str, days: list[date]) -> DataFrame:
    """Each report key's row from the latest batch that changed it."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*REPORT_KEYS).orderBy(F.desc("batch_id"))
    latest = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select(*REPORT_KEYS, *[day_column_name(d) for d in days])
