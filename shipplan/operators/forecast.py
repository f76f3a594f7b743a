"""Forecast vintages, revisions and accuracy against shipped history.

A vintage is the forecast published on one ``forecast_date``. Its value for a
key is the largest non-null value among its rows, so exact repeats change
nothing. Every job pre-aggregates to one row per key and vintage before any
window or join, which bounds the per-key work by the number of vintages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipplan.functions import trimmed_warehouse

SERIES_KEYS = ["region", "org", "fc", "flow", "metric_name", "target_date"]


def vintage_values(forecast: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One row per key and vintage with the vintage's value."""
    return forecast.groupBy(*keys, "forecast_date").agg(F.max("metric_value").alias("metric_value"))


def latest_vintage(forecast: DataFrame) -> DataFrame:
    """The latest vintage's value per series, with the number of vintages."""
    return (
        vintage_values(forecast)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("forecast_date").alias("forecast_date"),
            F.max_by("metric_value", "forecast_date").alias("metric_value"),
            F.count(F.lit(1)).alias("n_vintages"),
        )
    )


def revisions(forecast: DataFrame) -> DataFrame:
    """Change of each vintage's value against the previous vintage of the same series."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("forecast_date")
    v = vintage_values(forecast).select(
        "*",
        F.lag("forecast_date").over(w).alias("prev_forecast_date"),
        F.lag("metric_value").over(w).alias("prev_value"),
    )
    return v.where(F.col("prev_forecast_date").isNotNull()).select(
        *SERIES_KEYS,
        "forecast_date",
        "prev_forecast_date",
        "metric_value",
        "prev_value",
        (F.col("metric_value") - F.col("prev_value")).alias("change"),
    )


def daily_shipments(items: DataFrame, *, first: date | None = None, last: date | None = None) -> DataFrame:
    """Distinct shipments per warehouse (trailing blanks dropped) and ship day."""
    if first is not None and last is not None:
        items = items.where(F.col("ship_day").between(F.lit(first), F.lit(last)))
    return items.groupBy(trimmed_warehouse().alias("warehouse"), "ship_day").agg(
        F.count_distinct("fulfillment_shipment_id").alias("actual")
    )


def accuracy(
    forecast: DataFrame,
    items: DataFrame,
    *,
    metric: str,
    flow: str,
    first: date,
    last: date,
) -> DataFrame:
    """Each (warehouse, target, vintage) forecast beside the shipments made that day.

    Region and org are ignored: the forecast is the largest value over all rows
    of the triple. Actuals are distinct shipment ids of the warehouse on the
    target day, any entity, 0 when none.
    """
    f = (
        forecast.where(
            (F.col("metric_name") == F.lit(metric))
            & (F.col("flow") == F.lit(flow))
            & F.col("target_date").between(F.lit(first), F.lit(last))
        )
        .groupBy("fc", "target_date", "forecast_date")
        .agg(F.max("metric_value").alias("forecast"))
        .withColumn("_warehouse", F.rtrim("fc"))
    )
    actual = daily_shipments(items, first=first, last=last).select(
        F.col("warehouse").alias("_warehouse"), F.col("ship_day").alias("target_date"), "actual"
    )
    j = f.join(actual, ["_warehouse", "target_date"], "left")
    act = F.coalesce(F.col("actual"), F.lit(0)).cast("long")
    return j.select(
        "fc",
        "target_date",
        "forecast_date",
        F.date_diff("target_date", "forecast_date").cast("int").alias("lead_days"),
        "forecast",
        act.alias("actual"),
        F.when(act > 0, F.abs(F.col("forecast") - act) / act).alias("abs_pct_error"),
    )


def error_by_lead(acc: DataFrame) -> DataFrame:
    """Mean absolute percentage error and volume bias per lead time."""
    ok = F.col("forecast").isNotNull() & (F.col("actual") > 0)
    return acc.groupBy("lead_days").agg(
        F.count(F.when(ok, F.lit(1))).alias("n"),
        F.avg(F.when(ok, F.col("abs_pct_error"))).alias("mape"),
        (
            F.try_divide(F.sum(F.when(ok, F.col("forecast"))), F.sum(F.when(ok, F.col("actual"))).cast("double"))
            - F.lit(1.0)
        ).alias("bias"),
    )


def bias_regression(acc: DataFrame) -> DataFrame:
    """Least-squares line actual = intercept + slope * forecast, per lead time."""
    rows = acc.where(F.col("forecast").isNotNull())
    y = F.col("actual").cast("double")
    return rows.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, "forecast").alias("slope"),
        F.regr_intercept(y, "forecast").alias("intercept"),
    )


def vintage_spread(forecast: DataFrame, *, metric: str, flow: str) -> DataFrame:
    """How far vintages disagree per warehouse and target day."""
    rows = forecast.where((F.col("metric_name") == F.lit(metric)) & (F.col("flow") == F.lit(flow)))
    out = rows.groupBy("fc", "target_date").agg(
        F.count_distinct("forecast_date").alias("n_vintages"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
    )
    return out.withColumn("spread", F.col("max_value") - F.col("min_value"))
