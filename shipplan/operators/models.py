"""Forecast models learned from shipment history with DataFrame aggregations.

Both models are seasonal: shipment volume and the speed mix move by weekday.
They train only on days before ``as_of`` and predict the horizon days, so the
history after ``as_of`` serves as held-out data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipplan.functions import half_even
from shipplan.operators.mix import numbered_weekdays, smoothing_weight


def published_forecast(
    forecast: DataFrame, *, metric: str, flow: str, as_of: date, targets: list[date] | None = None
) -> DataFrame:
    """The forecast known on ``as_of``: the latest vintage up to as_of, per warehouse and target.

    Days before as_of have the forecast that was known on the day itself. Without ``targets``
    all days are returned.
    """
    rows = forecast.where(
        (F.col("metric_name") == F.lit(metric))
        & (F.col("flow") == F.lit(flow))
        & (F.col("forecast_date") <= F.lit(as_of))
        & (F.col("forecast_date") <= F.col("target_date"))
    )
    if targets is not None:
        rows = rows.where(F.col("target_date").isin([F.lit(d) for d in targets]))
    per_vintage = rows.groupBy("fc", "target_date", "forecast_date").agg(F.max("metric_value").alias("v"))
    return per_vintage.groupBy(F.rtrim("fc").alias("warehouse"), "target_date").agg(
        F.max_by("v", "forecast_date").alias("published")
    )


def seasonal_volume(daily: DataFrame, *, as_of: date, targets: list[date]) -> DataFrame:
    """Predict daily volume from all days before ``as_of``: a straight trend times a weekday factor.

    ``daily`` has (warehouse, ship_day, actual). A weekday's factor is its mean over the
    warehouse's mean; the trend is the least-squares line through the days divided by
    their factors. With a single day the line is flat.
    """
    site, weekday = Window.partitionBy("warehouse"), Window.partitionBy("warehouse", "weekday")
    days = (
        daily.where((F.col("ship_day") < F.lit(as_of)) & (F.col("actual") > 0))
        .withColumn("weekday", F.weekday("ship_day"))
        .withColumn("factor", F.avg("actual").over(weekday) / F.avg("actual").over(site))
        .withColumn("level", F.col("actual") / F.col("factor"))
        .withColumn("t", F.date_diff("ship_day", F.lit(as_of)).cast("double"))
        .withColumn("slope", F.coalesce(F.regr_slope("level", "t").over(site), F.lit(0.0)))
        .withColumn("start", F.avg("level").over(site) - F.col("slope") * F.avg("t").over(site))
        .withColumn("n_days", F.count(F.lit(1)).over(site))
    )
    fitted = days.groupBy("warehouse", "weekday").agg(*[F.first(c).alias(c) for c in ("factor", "slope", "start", "n_days")])
    trend = F.col("start") + F.col("slope") * F.date_diff("target_date", F.lit(as_of))
    return (
        fitted.withColumn("target_date", F.explode(F.array(*[F.lit(d) for d in targets])))
        .where(F.weekday("target_date") == F.col("weekday"))
        .select("warehouse", "target_date", (F.greatest(trend, F.lit(0.0)) * F.col("factor")).alias("predicted"), "n_days")
    )


def mix_forecast(
    mix: DataFrame, volume: DataFrame, *, as_of: date, targets: list[date], alpha: float = 0.3
) -> DataFrame:
    """Predict each warehouse's speed mix on ``targets`` from past mixes, weekday and forecast volume.

    ``mix`` is a per-warehouse daily mix (warehouse, ship_day, ship_option_group, p), ``volume``
    the forecast (warehouse, target_date, published) of past days and targets. A label's share
    starts from its exponentially smoothed share on that weekday. Days busier than their weekday
    usually is can have another mix: for each warehouse and label, a least-squares slope tells how
    the share moves with the logarithm of the forecast over the weekday's usual one. Slopes
    shrink towards 0 as far as chance alone could explain them. Shares are kept from falling
    below 0 and add up to 1; they also split the target's forecast into packages.
    """
    site, weekday, day = (Window.partitionBy("warehouse", *c) for c in ([], ["weekday"], ["ship_day"]))
    forecast = volume.select("warehouse", "target_date", "published", F.ln("published").alias("size"))
    once = F.col("line") == 1  # One of a day's rows, so that each day counts once.
    days = (
        numbered_weekdays(mix.where(F.col("ship_day") < F.lit(as_of)), by=["warehouse"])
        .join(forecast.withColumnRenamed("target_date", "ship_day"), ["warehouse", "ship_day"], "left")
        .withColumn("line", F.row_number().over(day.orderBy("ship_option_group")))
        .withColumn("usual", F.avg(F.when(once, F.col("size"))).over(weekday))
        .withColumn("x", F.coalesce(F.col("size") - F.col("usual"), F.lit(0.0)))
        .withColumn("xx", F.sum(F.when(once, F.col("x") ** 2)).over(site))
        .withColumn("p", F.coalesce("p", F.lit(0.0)))
    )
    # x adds up to 0 over a weekday's days, so days without the label, whose share is 0, need no rows.
    label = Window.partitionBy("warehouse", "ship_option_group")
    spread = F.sum("p2").over(label) - F.sum(F.col("p1") ** 2 / F.col("n")).over(label)
    free = F.sum("n").over(label) - F.count(F.lit(1)).over(label) - 1
    slopes = (
        days.groupBy("warehouse", "weekday", "ship_option_group")
        .agg(
            F.sum(smoothing_weight(alpha) * F.col("p")).alias("smoothed_p"),
            F.sum("p").alias("p1"), F.sum(F.col("p") ** 2).alias("p2"), F.sum(F.col("p") * F.col("x")).alias("xp"),
            *[F.max(c).alias(c) for c in ("n", "usual", "xx")],
        )
        .withColumn("slope", F.try_divide(F.sum("xp").over(label), F.col("xx")))
        .withColumn("chance", F.try_divide(F.greatest(spread - F.col("slope") ** 2 * F.col("xx"), F.lit(0.0)), free * F.col("xx")))
        .withColumn("slope", F.when(free > 0, F.col("slope") * F.greatest(1 - F.try_divide("chance", F.col("slope") ** 2), F.lit(0.0))))
    )
    moved = F.coalesce(F.col("slope") * (F.col("size") - F.col("usual")), F.lit(0.0))
    total = F.sum("share").over(Window.partitionBy("warehouse", "target_date"))
    return (
        forecast.where(F.col("target_date").isin([F.lit(d) for d in targets]))
        .withColumn("weekday", F.date_format("target_date", "EEEE"))
        .join(slopes, ["warehouse", "weekday"])
        .withColumn("share", F.greatest(F.col("smoothed_p") + moved, F.lit(0.0)))
        .withColumn("p", F.try_divide(F.col("share"), total))
        .select(
            "warehouse", "target_date", "ship_option_group", "p", F.col("published").alias("forecast_value"),
            half_even(F.col("published") * F.col("p")).alias("predicted_packages"),
        )
    )
