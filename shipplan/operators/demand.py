"""Demand selection, sample dates and the split of demand into packages.

The demand of the horizon is split over the speed mix measured on the same
weekday of the previous Monday-to-Sunday week. Every demand row meets every mix
row of its sample day in one equi-join, instead of one history query per row.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipplan.functions import date_part_text, half_even, sample_date
from shipplan.settings import SHIPMENTS_METRIC

FORECAST_COLUMNS = [
    "region",
    "org",
    "forecast_date",
    "target_date",
    "fc",
    "flow",
    "metric_name",
    "metric_value",
]


def select_demand(
    forecast: DataFrame,
    *,
    as_of: date,
    days_ahead: int = 3,
    metric: str = SHIPMENTS_METRIC,
) -> DataFrame:
    """Distinct forecast rows of ``metric`` with target from ``as_of`` to ``as_of + days_ahead``.

    Both ends are included, so the horizon has ``days_ahead + 1`` days. Every
    vintage (``forecast_date``) and warehouse is kept; exact repeats collapse,
    while rows that differ only in value stay apart.
    """
    last = as_of + timedelta(days=days_ahead)
    return (
        forecast.where(
            (F.col("metric_name") == F.lit(metric))
            & F.col("target_date").between(F.lit(as_of), F.lit(last))
        )
        .select(*FORECAST_COLUMNS)
        .distinct()
    )


def with_sample_date(
    df: DataFrame, *, as_of: date | Column, date_col: str = "target_date"
) -> DataFrame:
    """Add ``sample_date`` (same weekday, previous week of ``as_of``) and its weekday name."""
    return df.withColumn("sample_date", sample_date(date_col, as_of)).withColumn(
        "sample_weekday", F.date_format("sample_date", "EEEE")
    )


def allocate(
    demand: DataFrame,
    mix: DataFrame,
    *,
    units_per_package: float = 1,
    keep: tuple[str, ...] = (),
    broadcast_mix: bool = True,
    on: tuple[str, ...] = (),
) -> DataFrame:
    """Split each demand row over the mix rows of its sample date.

    ``nb_packages`` is ``metric_value * p`` in double precision, rounded half to
    even; ``units`` is ``units_per_package * nb_packages``, rounded the same way.
    A NULL value or share gives NULL counts. Demand whose sample date has no mix
    row produces nothing (inner join); parts need not add up to the demand.

    ``broadcast_mix`` is right when the mix holds six labels (five names and NULL) for
    each of a bounded number of days. For a mix per warehouse, pass False and let
    adaptive execution pick the join.
    """
    m = mix.select(
        *on,
        F.col("ship_day").alias("sample_date"),
        F.col("ship_option_group").alias("sog"),
        "p",
    )
    joined = demand.join(F.broadcast(m) if broadcast_mix else m, [*on, "sample_date"], "inner")
    nb = half_even(F.col("metric_value") * F.col("p"))
    return joined.select(
        *keep,
        F.col("fc").alias("warehouse"),
        "sog",
        *([] if "target_date" in keep else ["target_date"]),
        nb.alias("nb_packages"),
        half_even(F.lit(float(units_per_package)) * nb).alias("units"),
    )


def format_demand(allocation: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven fields of the demand file; day, month and year as zero-padded text."""
    return allocation.select(
        *keep,
        "warehouse",
        "sog",
        date_part_text("target_date", "d").alias("order_or_slam_day"),
        date_part_text("target_date", "m").alias("order_or_slam_month"),
        date_part_text("target_date", "y").alias("order_or_slam_year"),
        "nb_packages",
        "units",
    )


def demand_by_day(demand: DataFrame) -> DataFrame:
    """Selected volume per warehouse and target day, with the vintages behind it.

    Pre-aggregates per vintage first, so the second step sees at most one row per
    (warehouse, target, vintage). ``latest_value`` is the largest value of the
    latest vintage, NULL when that vintage has no value.
    """
    per_vintage = demand.groupBy("fc", "target_date", "forecast_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("metric_value").alias("total"),
        F.max("metric_value").alias("vmax"),
    )
    return per_vintage.groupBy("fc", "target_date").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("forecast_date").cast("long").alias("n_vintages"),
        F.sum("total").alias("total_value"),
        F.max_by("vmax", "forecast_date").alias("latest_value"),
    )


def rounding_gap(demand: DataFrame, mix: DataFrame, *, units_per_package: float = 1) -> DataFrame:
    """For each demand row with a mix, the rounded parts' sum against its value.

    Demand rows are distinct (see ``select_demand``), so grouping on all eight
    columns gives one output row per demand row.
    """
    parts = allocate(demand, mix, units_per_package=units_per_package, keep=tuple(FORECAST_COLUMNS))
    parts = parts.select(*FORECAST_COLUMNS, F.col("nb_packages").alias("nb"))
    out = parts.groupBy(*FORECAST_COLUMNS).agg(
        F.sum("nb").alias("allocated"),
        F.count(F.lit(1)).cast("long").alias("n_groups"),
    )
    return out.select(
        *FORECAST_COLUMNS,
        F.when(F.col("metric_value").isNotNull(), F.col("allocated")).cast("long").alias("allocated"),
        (F.col("allocated") - F.col("metric_value")).alias("gap"),
        "n_groups",
    )


def without_history(demand_with_sample: DataFrame, mix_days: DataFrame) -> DataFrame:
    """Demand rows whose sample date has no mix row; the allocation drops these."""
    days = mix_days.select(F.col("ship_day").alias("sample_date")).distinct()
    return demand_with_sample.join(days, "sample_date", "left_anti").select(*FORECAST_COLUMNS, "sample_date")


def fallback_sample_date(
    demand_with_sample: DataFrame, history_days: DataFrame, *, max_weeks_back: int = 8
) -> DataFrame:
    """Step back a week at a time from the sample date to the first day with history.

    Each demand row gets ``max_weeks_back + 1`` candidate days (a fixed number),
    matched to the distinct history days by equality; ``weeks_back`` is the
    smallest matching step. Both are NULL when no candidate has history.
    """
    days = history_days.select(F.col("ship_day").alias("candidate")).distinct()
    steps = demand_with_sample.select(
        *FORECAST_COLUMNS,
        "sample_date",
        F.explode(F.sequence(F.lit(0), F.lit(max_weeks_back))).alias("k"),
    ).withColumn("candidate", F.date_sub("sample_date", F.col("k") * 7))
    hit = steps.join(days.withColumn("hit", F.lit(True)), "candidate", "left")
    best = hit.groupBy(*FORECAST_COLUMNS, "sample_date").agg(
        F.min(F.when(F.col("hit"), F.col("k"))).alias("weeks_back")
    )
    return best.select(
        *FORECAST_COLUMNS,
        F.date_sub("sample_date", F.col("weeks_back") * 7).alias("found_date"),
        F.col("weeks_back").cast("int").alias("weeks_back"),
    )
