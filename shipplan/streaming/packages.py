"""Lasting package records from the shipped-item stream.

A package's items land over hours or days. Its record holds what has landed so far and closes
once nothing more came for a while; only then is the record appended, so readers can count
packages without reading items again. Packages that are still open are kept in files beside the
checkpoint, under the id of the micro-batch that left them so. A batch that is run again thus
starts from the same packages and replaces what it wrote.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shipplan.functions import trimmed_warehouse
from shipplan.streaming.items import write_by_batch

#: A package gets no more items once this long nothing has landed for it.
QUIET = timedelta(hours=72)

PACKAGE = ["warehouse", "ship_day", "fulfillment_shipment_id", "package_id"]

PACKAGE_RECORDS = T.StructType([
    T.StructField("warehouse", T.StringType()), T.StructField("ship_day", T.DateType()),
    T.StructField("fulfillment_shipment_id", T.StringType()), T.StructField("package_id", T.StringType()),
    T.StructField("first_loaded", T.TimestampNTZType()), T.StructField("last_loaded", T.TimestampNTZType()),
    T.StructField("n_items", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("ship_options", T.ArrayType(T.StringType())),
])
_STATE = T.StructType([*PACKAGE_RECORDS.fields, T.StructField("closed", T.BooleanType()), T.StructField("batch_id", T.IntegerType())])


def package_records(items: DataFrame, *, quiet: timedelta = QUIET, opened: DataFrame | None = None) -> DataFrame:
    """One row per package and stretch of landings less than ``quiet`` apart.

    A row that lands ``quiet`` or more after the package's last one starts a new record. Rows
    without a package id are left out. ``opened`` are records that the rows may go on with.
    """
    option = F.col("ordering_ship_option")
    rows = items.where("package_id is not null").select(
        trimmed_warehouse().alias("warehouse"), *PACKAGE[1:], F.col("loaded_at").alias("first_loaded"), F.col("loaded_at").alias("last_loaded"),
        F.lit(1).cast("long").alias("n_items"), F.col("quantity").cast("long").alias("units"), F.array_compact(F.array(option)).alias("ship_options"),
    )
    if opened is not None:
        rows = rows.union(opened.select(*rows.columns))
    landed = Window.partitionBy(*PACKAGE).orderBy("first_loaded")
    before = F.max("last_loaded").over(landed.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("fresh", F.col("first_loaded") >= before + F.lit(quiet))
        .withColumn("record", F.count_if("fresh").over(landed.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*PACKAGE, "record")
        .agg(
            F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"), F.sum("n_items").alias("n_items"),
            F.sum("units").alias("units"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("ship_options")))).alias("ship_options"),
        )
        .select(*PACKAGE_RECORDS.names)
    )


def start_package_records(items: DataFrame, *, path: str, checkpoint: str, quiet: timedelta = QUIET) -> StreamingQuery:
    """Append each package record to ``path`` once, when it closes.

    Rows must arrive in the order of their load times, micro-batch by micro-batch. A record closes
    when the latest load time is ``quiet`` past its last row.
    """
    state = f"{checkpoint}/open-packages"

    def sink(batch: DataFrame, batch_id: int) -> None:
        def left_by(batch_id: int, closed: bool) -> DataFrame:
            rows = batch.sparkSession.read.schema(_STATE).parquet(state)
            return rows.where((F.col("batch_id") == batch_id) & (F.col("closed") == closed)).select(*PACKAGE_RECORDS.names)

        latest = F.lit(str(batch.agg(F.max("loaded_at")).first()[0])).cast("timestamp_ntz")
        records = package_records(batch, quiet=quiet, opened=left_by(batch_id - 1, False) if batch_id else None)
        write_by_batch(records.withColumn("closed", F.col("last_loaded") + F.lit(quiet) <= latest), batch_id, state)
        write_by_batch(left_by(batch_id, True), batch_id, path)

    return items.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def read_package_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PACKAGE_RECORDS).parquet(path).select(*PACKAGE_RECORDS.names)
