"""The daily planning cycle: take in what has landed, then plan from what was known that day.

A cycle may be a day or any number of days behind. It catches up in one pass: a package counts
from the day its first item landed, so one table of first landings, far smaller than the
history, gives the speed mix as it was known on every one of the days.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipplan.functions import speed_label
from shipplan.operators import demand as D
from shipplan.operators import mix as M
from shipplan.operators.incremental import local_time
from shipplan.plans.mix import SITE_MATCHED_ITEMS_SQL
from shipplan.schemas import DEMAND_FILE, SHIPMENT_ITEMS
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_table
from shipplan.sources.files import DEMAND_TEXT
from shipplan.sources.published import PublishedTable

DAILY_DEMAND = T.StructType([*DEMAND_FILE.fields, T.StructField("as_of", T.DateType())])


def known_mix(matched: DataFrame) -> DataFrame:
    """The speed mix of every ship day as known on each day that is planned from it.

    ``matched`` has ``ship_day, group_name, package_key, loaded_at``. A ship day is the sample
    date of runs in the week after its own, so it has at most seven versions.
    """
    first = matched.groupBy("ship_day", speed_label("group_name").alias("ship_option_group"), "package_key").agg(
        F.min(F.to_date("loaded_at")).alias("landed"))
    arrivals = first.groupBy("ship_day", "ship_option_group", "landed").agg(F.count("package_key").alias("n"))
    next_week = F.date_add(F.trunc("ship_day", "week"), 7)
    counts = (
        arrivals.withColumn("as_of", F.explode(F.sequence(next_week, F.date_add(next_week, 6))))
        .where("landed <= as_of")
        .groupBy("as_of", "ship_day", "ship_option_group")
        .agg(F.sum("n").alias("sub_total"))
    )
    return M.with_share(counts, by=("as_of", "ship_day"))


def plan_days(items: DataFrame, options: DataFrame, forecast: DataFrame, run: RunSettings, first: date, last: date) -> DataFrame:
    """The demand rows of every day from ``first`` to ``last``, each from what was known that day."""
    asked = (
        forecast.where(
            (F.col("metric_name") == F.lit(run.metric)) & (F.col("forecast_date") <= F.lit(last))
            & F.col("target_date").between(F.lit(first), F.lit(last + timedelta(days=run.days_ahead)))
        )
        .select(*D.FORECAST_COLUMNS)
        .distinct()
        .withColumn("as_of", F.explode(F.sequence(F.date_sub("target_date", run.days_ahead), "target_date")))
        .where(F.col("as_of").between(F.lit(first), F.lit(last)) & (F.col("forecast_date") <= F.col("as_of")))
    )
    sampled = F.col("ship_day").between(F.lit(first - timedelta(days=13)), F.lit(last - timedelta(days=1)))
    matched = M.matched_items(
        items.where(sampled), options, warehouse=run.warehouse, legal_entity=run.legal_entity, group_types=run.group_types)
    rows = D.allocate(
        D.with_sample_date(asked, as_of=F.col("as_of")), known_mix(matched),
        units_per_package=run.units_per_package, keep=("as_of",), broadcast_mix=False, on=("as_of",))
    return D.format_demand(rows, keep=("as_of",)).select(*DAILY_DEMAND.names)


class PlanningCycle:
    """A history table and the demand files of each day under ``path``, kept up to date by ``run``."""

    def __init__(self, spark: SparkSession, root: str, path: str, settings: RunSettings = STANDARD_RUN):
        self.spark, self.root, self.settings = spark, root, settings
        self.history = PublishedTable(spark, f"{path}/history", SHIPMENT_ITEMS)
        self.demand = PublishedTable(spark, f"{path}/demand", DAILY_DEMAND, part="as_of", source="csv", **DEMAND_TEXT)

    def take_in(self, last: date) -> None:
        """Append the items that landed since the last time, up to the end of ``last``."""
        cursor, end = self.history.cursor(), datetime.combine(last, time.max)
        if cursor is None or cursor < end:
            items = read_table(self.spark, self.root, "shipment_items").where(F.col("loaded_at") <= local_time(end))
            landed = items if cursor is None else items.where(F.col("loaded_at") > local_time(cursor))
            self.history.publish(self.history.stage(landed.hint("rebalance", "ship_day"), ["ship_day"]), cursor=end)

    def next_day(self) -> date:
        """The first day without a plan."""
        done = self.demand.log().agg(F.max("part")).first()[0]
        return date.fromisoformat(done) + timedelta(days=1) if done else self.settings.backfill_start

    def stage(self, last: date) -> tuple[str, list[date]]:
        """Write the files of all days without a plan up to ``last``; nobody reads them yet."""
        first = self.next_day()
        options, forecast = (read_table(self.spark, self.root, name) for name in ("option_groups", "demand_forecast"))
        rows = plan_days(self.history.read(), options, forecast, self.settings, first, last)
        return self.demand.stage(rows.hint("rebalance", "as_of"), ["as_of"]), [first + timedelta(days=i) for i in range((last - first).days + 1)]

    def run(self, last: date) -> None:
        """Plan every day up to ``last`` that has no plan yet.

        Items are taken in before the plans are made, and plans become visible together. After
        a stop at any point the next run does what is missing, and nothing twice.
        """
        if self.next_day() <= last:
            self.take_in(last)
            folder, days = self.stage(last)
            self.demand.publish(folder, parts=days)


def daily_planning_cycle(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """The demand rows of every day of the history, planned from what was known on that day.

    A first run goes four weeks, a second one catches up to the end.
    """
    cycle = PlanningCycle(spark, root, path or run_dir(spark, "planning-cycle"), run)
    cycle.run(min(run.backfill_start + timedelta(days=27), run.history_end))
    cycle.run(run.history_end)
    return cycle.demand.read().select("as_of", *DEMAND_FILE.names)


# Reference SQL (DuckDB dialect) for the standard run, over views named after the input tables.

DAILY_PLANNING_CYCLE_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2026-01-12', DATE '2026-03-30', INTERVAL 1 DAY) t(d)),
demand AS (
  SELECT DISTINCT as_of, region, org, forecast_date, target_date, fc, flow, metric_name, metric_value,
         CAST(date_trunc('week', as_of) AS DATE) - 8 + CAST(isodow(target_date) AS INTEGER) AS sample_date
  FROM demand_forecast JOIN days ON target_date BETWEEN as_of AND as_of + 3 AND forecast_date <= as_of
  WHERE metric_name = 'Forecasted Customer Shipments'
),
mix AS (
  SELECT as_of, ship_day, label, count(DISTINCT package_key) AS n
  FROM ({SITE_MATCHED_ITEMS_SQL}) JOIN days ON CAST(loaded_at AS DATE) <= as_of AND ship_day BETWEEN as_of - 13 AND as_of
  GROUP BY ALL
),
shares AS (SELECT *, n / nullif(sum(n) OVER (PARTITION BY as_of, ship_day), 0) AS p FROM mix),
parts AS (
  SELECT d.*, label, CAST(round_even(metric_value * p, 0) AS BIGINT) AS nb_packages
  FROM demand d JOIN shares s ON s.as_of = d.as_of AND s.ship_day = d.sample_date
)
SELECT as_of, fc AS warehouse, label AS sog, strftime(target_date, '%d') AS order_or_slam_day,
       strftime(target_date, '%m') AS order_or_slam_month, strftime(target_date, '%Y') AS order_or_slam_year,
       nb_packages, nb_packages AS units
FROM parts
"""
