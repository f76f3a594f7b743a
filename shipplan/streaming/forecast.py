"""The current forecast, kept up to date while vintages are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipplan.sources.published import PublishedTable

KEY = ["region", "org", "fc", "flow", "metric_name", "target_date"]


def latest_values(rows: DataFrame) -> DataFrame:
    """Per key the latest vintage and the largest value published in it."""
    per_vintage = rows.groupBy(*KEY, "forecast_date").agg(F.max("metric_value").alias("metric_value"))
    value = F.struct("forecast_date", "metric_value")
    return per_vintage.groupBy(*KEY).agg(F.max_by(value, "forecast_date").alias("v")).select(*KEY, "v.*")


def start_upsert(forecast: DataFrame, table: PublishedTable, *, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch into ``table``, whose parts are target dates.

    Only the target dates in a batch are rewritten, a few weeks of them at most. Merging
    the same rows again changes nothing, so a replayed batch is harmless.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r[0] for r in batch.select("target_date").distinct().collect())
        if days:
            known = table.read().where(F.col("target_date").isin(days))
            new = batch.select(*KEY, "forecast_date", "metric_value")
            table.publish(table.stage(latest_values(known.select(*new.columns).union(new))), parts=days)

    return forecast.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).start()
