"""Carrier plan reports: packages per carrier, sort code, cut-off time and day.

The report pivots days into columns with one conditional sum per day in a
single aggregation (one shuffle), so its columns follow from the report days
alone and are known before any data is read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipplan.functions import cutoff_time, day_column_name

REPORT_KEYS = ["carrier", "sort_code", "cpt_time"]


def run_rows(plan: DataFrame, *, title: str, scenario: str | list[str]) -> DataFrame:
    """Rows of one plan run and scenario (or list of scenarios); text compares exactly."""
    scen = F.col("scenario_id").isin(scenario) if isinstance(scenario, list) else F.col("scenario_id") == F.lit(scenario)
    return plan.where((F.col("simulation_title") == F.lit(title)) & scen)


def day_sum(day: Column, on: date | Column, value: str = "nb_packages") -> Column:
    """Sum of ``value`` over rows on ``on``; NULL when no such row has a value."""
    target = F.lit(on) if isinstance(on, date) else on
    return F.sum(F.when(day == target, F.col(value)))


def carrier_report(plan: DataFrame, *, title: str, scenario: str, days: list[date]) -> DataFrame:
    """One row per (carrier, sort code, cut-off time) of the run, one column per day.

    There is no date filter and no zero fill: a cell is NULL when nothing falls on
    its day, and keys seen only on other days give all-NULL rows.
    """
    rows = run_rows(plan, title=title, scenario=scenario)
    day = F.to_date("cpt_datetime")
    return rows.groupBy("carrier", "sort_code", cutoff_time().alias("cpt_time")).agg(
        *[day_sum(day, d).alias(day_column_name(d)) for d in days]
    )


RUN_DATE_PATTERN = r"^[^-]*-[^-]*-(\d{4}-\d{2}-\d{2})"


def run_date(title: Column | str = "simulation_title") -> Column:
    """The date right after the second hyphen of a run title, NULL when there is none."""
    t = F.col(title) if isinstance(title, str) else title
    text = F.regexp_extract(t, RUN_DATE_PATTERN, 1)
    return F.when(text != F.lit(""), F.try_to_date(text, "yyyy-MM-dd"))


def all_runs_report(plan: DataFrame, *, n_days: int = 3) -> DataFrame:
    """The carrier report of every run and scenario, days counted from each run's date."""
    rows = plan.withColumn("_run_date", run_date()).where(F.col("_run_date").isNotNull())
    day = F.to_date("cpt_datetime")
    return rows.groupBy("simulation_title", "scenario_id", "carrier", "sort_code", cutoff_time().alias("cpt_time")).agg(
        *[day_sum(day, F.date_add(F.col("_run_date"), k)).alias(f"day_{k}") for k in range(n_days)]
    )


def daily_totals(plan: DataFrame) -> DataFrame:
    """Packages and rows per run, scenario, carrier and cut-off day."""
    return plan.groupBy(
        "simulation_title", "scenario_id", "carrier", F.to_date("cpt_datetime").alias("day")
    ).agg(F.sum("nb_packages").alias("nb_packages"), F.count(F.lit(1)).alias("n_rows"))


def scenario_difference(
    plan: DataFrame, *, title: str, scenario: str, baseline: str
) -> DataFrame:
    """Scenario minus baseline packages per carrier, sort code and day (missing side 0)."""
    rows = run_rows(plan, title=title, scenario=[scenario, baseline])
    s = F.coalesce(F.sum(F.when(F.col("scenario_id") == scenario, F.col("nb_packages"))), F.lit(0))
    b = F.coalesce(F.sum(F.when(F.col("scenario_id") == baseline, F.col("nb_packages"))), F.lit(0))
    out = rows.groupBy("carrier", "sort_code", F.to_date("cpt_datetime").alias("day")).agg(
        s.cast("long").alias("scenario_packages"), b.cast("long").alias("baseline_packages")
    )
    return out.withColumn("diff", F.col("scenario_packages") - F.col("baseline_packages"))


def share_of(df: DataFrame, value: str, by: list[str], out: str = "share") -> DataFrame:
    """Each row's share of ``value`` within ``by``; NULL when that total is 0 or NULL."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def cutoff_profile(rows: DataFrame) -> DataFrame:
    """Packages per carrier and cut-off time over all days, with the carrier share."""
    agg = rows.groupBy("carrier", cutoff_time().alias("cpt_time")).agg(F.sum("nb_packages").alias("nb_packages"))
    return share_of(agg, "nb_packages", ["carrier"])


def top_sort_codes(rows: DataFrame, *, days: list[date], k: int = 10) -> DataFrame:
    """The ``k`` sort codes with most packages per carrier on the report days.

    Rows without a sort code or packages don't count. Ties are broken by sort code. Only the aggregated
    (carrier, sort code) rows are ranked.
    """
    counted = rows.where(
        F.to_date("cpt_datetime").isin([F.lit(d) for d in days]) & F.col("sort_code").isNotNull() & F.col("nb_packages").isNotNull()
    )
    agg = counted.groupBy("carrier", "sort_code").agg(F.sum("nb_packages").alias("total"))
    w = Window.partitionBy("carrier").orderBy(F.desc("total"), "sort_code")
    ranked = agg.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("carrier", F.col("rank").cast("int"), "sort_code", "total")


def run_summary(plan: DataFrame) -> DataFrame:
    """Size and span of every plan run and scenario."""
    return plan.groupBy("simulation_title", "scenario_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("carrier").alias("n_carriers"),
        F.count_distinct("sort_code").alias("n_sort_codes"),
        F.min("cpt_datetime").alias("first_cutoff"),
        F.max("cpt_datetime").alias("last_cutoff"),
        F.sum("nb_packages").alias("nb_packages"),
    )


def rollup_totals(rows: DataFrame, *, days: list[date]) -> DataFrame:
    """Totals per (carrier, sort code), per carrier and overall on the report days.

    ``grouping_id`` tells the levels apart, so a NULL sort code stays a group of
    its own at the sort-code level.
    """
    in_days = rows.where(F.to_date("cpt_datetime").between(F.lit(min(days)), F.lit(max(days))))
    agg = in_days.rollup("carrier", "sort_code").agg(
        F.sum("nb_packages").alias("nb_packages"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "sort_code").when(F.col("_g") == 1, "carrier").otherwise("total")
    return agg.select(level.alias("level"), "carrier", "sort_code", "nb_packages")


def cutoff_times(rows: DataFrame) -> DataFrame:
    """Distinct cut-off times per carrier and sort code, with the number of days using each."""
    return rows.groupBy("carrier", "sort_code", cutoff_time().alias("cpt_time")).agg(
        F.count_distinct(F.to_date("cpt_datetime")).alias("n_days")
    )


def outside_window(rows: DataFrame, *, days: list[date]) -> DataFrame:
    """Rows dated before or after the report days, per carrier and day."""
    day = F.to_date("cpt_datetime")
    out = rows.where((day < F.lit(min(days))) | (day > F.lit(max(days))))
    return out.groupBy("carrier", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("nb_packages").alias("nb_packages")
    )


def carrier_shares(rows: DataFrame) -> DataFrame:
    """Each carrier's share of a day's packages; rows without packages are ignored."""
    agg = (
        rows.where(F.col("nb_packages").isNotNull())
        .groupBy(F.to_date("cpt_datetime").alias("day"), "carrier")
        .agg(F.sum("nb_packages").alias("nb_packages"))
    )
    return share_of(agg, "nb_packages", ["day"])
