"""Package counts, daily mix, late rows and hourly loads from the shipped-item stream.

A row is on time when it landed before ``late_days`` full days had passed since midnight of
its ship day. That depends on the row alone, never on how files are batched. On-time rows are
de-duplicated by (warehouse, day, label, package key) against the keys of earlier micro-batches,
which are kept in files beside the checkpoint; only those of the batch's ship days are read. A
wrong ship day, however far off, thus changes no other row's count. Rows that are too late go to a
table of their own. Each micro-batch writes under its own batch id,
so a batch replayed after a restart replaces what it wrote before.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shipplan.functions import package_key, speed_label, trimmed_warehouse
from shipplan.operators.mix import MAPPING_KEYS, outbound_mapping, with_share
from shipplan.schemas import SHIPMENT_ITEMS

GROUP = ["warehouse", "ship_day", "ship_option_group"]
_COUNTS = "warehouse string, ship_day date, ship_option_group string, sub_total long, batch_id int"
_KEYS = "warehouse string, ship_day date, ship_option_group string, package_key string, batch_id int"

LATE_DAYS = 3


def on_time(late_days: int = LATE_DAYS) -> Column:
    """Whether a row landed before the end of its lateness limit."""
    return F.col("loaded_at") < F.date_add("ship_day", late_days).cast("timestamp_ntz")


def on_time_keys(items: DataFrame, options: DataFrame, *, legal_entity: int, late_days: int = LATE_DAYS) -> DataFrame:
    """(warehouse, ship_day, label, package_key) of each matched row that is on time."""
    return (
        items.where((F.col("legal_entity_id") == F.lit(legal_entity)) & on_time(late_days))
        .join(outbound_mapping(options), MAPPING_KEYS, "inner")
        .select(
            trimmed_warehouse().alias("warehouse"),
            "ship_day",
            speed_label("group_name").alias("ship_option_group"),
            package_key().alias("package_key"),
        )
    )


def first_seen_keys(kept: DataFrame, batch_id: int, days: list[date]) -> DataFrame:
    """The different keys of a micro-batch that no earlier one had.

    ``kept`` has the keys of all micro-batches so far, repeats included; ``days`` are the ship days of this one's.
    """
    key = [*GROUP, "package_key"]
    new = kept.where(F.col("batch_id") == batch_id).select(*key, F.lit(True).alias("is_new"))
    earlier = kept.where((F.col("batch_id") < batch_id) & F.col("ship_day").isin(days)).select(*key, F.lit(False))
    return new.union(earlier).groupBy(*key).agg(F.bool_and("is_new").alias("is_new")).where("is_new")


def write_by_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows under its id, replacing what an earlier try left.

    The id is given as text: Spark writes a number into the code it generates, and would compile
    that code anew, and run it cold, in every micro-batch.
    """
    (
        rows.withColumn("batch_id", F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _start(rows: DataFrame, sink, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def start_group_counts(
    items: DataFrame, options: DataFrame, *, legal_entity: int, path: str, checkpoint: str, mix_path: str | None = None,
    warehouse: str = "", **limits,
) -> StreamingQuery:
    """Start the streaming package counts; increments land in ``path``.

    With ``mix_path``, the mix of ``warehouse`` on the days a micro-batch touched is written
    there, by day and label, in place of the days' earlier rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, seen = batch.sparkSession, f"{checkpoint}/seen-keys"
        write_by_batch(on_time_keys(batch, options, legal_entity=legal_entity, **limits), batch_id, seen)
        kept = spark.read.schema(_KEYS).parquet(seen)
        days = [row.ship_day for row in kept.where(F.col("batch_id") == batch_id).select("ship_day").distinct().collect()]
        counts = first_seen_keys(kept, batch_id, days).groupBy(*GROUP).agg(F.count("package_key").alias("sub_total"))
        write_by_batch(counts, batch_id, path)
        if mix_path:
            mix = daily_mix_from_counts(read_group_counts(spark, path).where(F.col("ship_day").isin(days)), warehouse)
            mix.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ship_day").parquet(mix_path)

    return _start(items, sink, checkpoint)


def start_late_rows(items: DataFrame, *, path: str, checkpoint: str, late_days: int = LATE_DAYS) -> StreamingQuery:
    """Append rows past the lateness limit, unchanged, with their delay in calendar days."""
    delay = F.date_diff(F.to_date("loaded_at"), "ship_day").alias("delay_days")
    late = items.where(~on_time(late_days)).select("*", delay)
    return _start(late, lambda batch, batch_id: write_by_batch(batch, batch_id, path), checkpoint)


def read_late_rows(spark: SparkSession, path: str) -> DataFrame:
    columns = T.StructType([*SHIPMENT_ITEMS.fields, T.StructField("delay_days", T.IntegerType())])
    return spark.read.schema(columns).parquet(path).select(*columns.names)


def start_package_counts(items: DataFrame, *, path: str, checkpoint: str) -> StreamingQuery:
    """Rows per package, warehouse and day of each micro-batch, without a lateness limit."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        keys = batch.groupBy(trimmed_warehouse().alias("warehouse"), "ship_day", package_key().alias("package_key"))
        write_by_batch(keys.agg(F.count(F.lit(1)).alias("n_rows")), batch_id, path)

    return _start(items, sink, checkpoint)


def read_package_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct packages and all rows per warehouse and ship day over the batches so far.

    Few packages come in more than one batch, so rows are brought together by package before they
    are grouped; grouping them where they are read would fill memory and save nothing.
    """
    package = ["warehouse", "ship_day", "package_key"]
    packages = spark.read.parquet(path).repartition(*package).groupBy(*package).agg(F.sum("n_rows").alias("n_rows"))
    return packages.groupBy("warehouse", "ship_day").agg(
        F.count("package_key").alias("n_packages"), F.sum("n_rows").cast("long").alias("n_rows")
    )


def read_group_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current counts: the increments of all committed batches added up per group."""
    inc = spark.read.schema(_COUNTS).parquet(path)
    return inc.groupBy(*GROUP).agg(F.sum("sub_total").cast("long").alias("sub_total"))


def daily_mix_from_counts(counts: DataFrame, warehouse: str) -> DataFrame:
    """The mix of one warehouse per ship day from the running counts."""
    site = counts.where(F.col("warehouse") == F.lit(warehouse.rstrip(" "))).drop("warehouse")
    return with_share(site).select("ship_day", "ship_option_group", "sub_total", "p")


def start_hourly_loads(items: DataFrame, *, path: str, checkpoint: str) -> StreamingQuery:
    """Rows, units and late rows landed per hour of load time, kept in checkpointed state.

    Update mode emits the hours a micro-batch changed; they are written under the batch id
    and ``read_hourly_loads`` takes each hour's latest row. A row counts as late here when its
    ship day lies two or more days before the day it landed.
    """
    hourly = items.groupBy(F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_if(F.date_diff(F.to_date("loaded_at"), "ship_day") >= 2).alias("n_late"),
    )
    return _start(hourly, lambda batch, batch_id: write_by_batch(batch, batch_id, path), checkpoint, "update")


def read_hourly_loads(spark: SparkSession, path: str) -> DataFrame:
    values = F.struct("n_rows", "units", "n_late")
    latest = spark.read.parquet(path).groupBy("window_start").agg(F.max_by(values, "batch_id").alias("v"))
    return latest.select("window_start", "v.*")
