"""What to reserve for the coming days, and why past plans were off."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipplan.functions import package_key, trimmed_warehouse
from shipplan.operators import demand as D
from shipplan.operators import mix as M
from shipplan.plans.mix import OUTBOUND_MATCHED_ITEMS_SQL, WAREHOUSE_DAILY_MIX_SQL, warehouse_daily_mix
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_table


def daily_values(forecast: DataFrame, metric: str) -> DataFrame:
    """The largest value of each warehouse, target date and vintage; nulls don't count."""
    return (
        forecast.where((F.col("metric_name") == F.lit(metric)) & F.col("metric_value").isNotNull())
        .groupBy(trimmed_warehouse("fc").alias("warehouse"), "target_date", "forecast_date")
        .agg(F.max("metric_value").alias("value"))
    )


def apportion(parts: DataFrame, total: str, weight: str, by: list[str], label: str) -> DataFrame:
    """Split ``total`` over the rows with equal ``by`` in proportion to ``weight``, in whole packages.

    Shares are rounded down, and what is left over goes one each to the largest remainders,
    ties in the order of ``label``, null last. The parts in ``nb_packages`` add up to the total.
    """
    group = Window.partitionBy(*by)
    exact = F.col(total).cast("decimal(19,0)") * F.col(weight).cast("decimal(18,0)")
    rest = exact % F.col("_all")
    return (
        parts.withColumn("_all", F.sum(weight).over(group).cast("decimal(19,0)"))
        .withColumn("_rest", rest)
        .withColumn("_down", ((exact - rest) / F.col("_all")).cast("long"))
        .withColumn("_left", F.col(total) - F.sum("_down").over(group))
        .withColumn("_turn", F.row_number().over(group.orderBy(F.desc("_rest"), F.asc_nulls_last(label))))
        .withColumn("nb_packages", F.col("_down") + (F.col("_turn") <= F.col("_left")).cast("long"))
        .drop("_all", "_rest", "_down", "_left", "_turn")
    )


def error_bounds(values: DataFrame, shipped: DataFrame, *, tenths: int = 9) -> DataFrame:
    """``warehouse, lead, ratio``: how far shipments may exceed a forecast made ``lead`` days ahead.

    Of n past days' ratios of shipped packages to forecast, the k-th smallest is taken, with k
    the smallest number that covers ``tenths`` in ten of n + 1 days. If a new day's ratio is as
    likely to fall anywhere among the past ones, it stays within the bound that often. With too
    few days there is no bound.
    """
    ratios = (
        values.where("value > 0").withColumn("lead", F.date_diff("target_date", "forecast_date"))
        .join(shipped, ["warehouse", "target_date"])
        .groupBy("warehouse", "lead")
        .agg(F.sort_array(F.collect_list(F.col("shipped") / F.col("value"))).alias("ratios"))
    )
    k = F.ceil(F.lit(tenths) * (F.size("ratios") + 1) / 10).cast("int")
    return ratios.withColumn("ratio", F.get("ratios", k - 1)).where("ratio is not null").drop("ratios")


def capacity_reservation(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """Packages to reserve per warehouse, horizon day and speed label, enough on nine days in ten.

    The latest forecast is raised by the bound of its lead time and split like the packages of
    its sample date or, if there were none, of the nearest earlier same weekday. Only what was
    known on ``as_of`` counts. The plan goes to ``<path>/reserved``, and forecast days without
    a value, history or bound to ``<path>/unreserved``.
    """
    forecast = read_table(spark, root, "demand_forecast").where(F.col("forecast_date") <= F.lit(run.as_of))
    landed = read_table(spark, root, "shipment_items").where(F.to_date("loaded_at") <= F.lit(run.as_of))
    values = daily_values(forecast, run.metric)
    horizon = D.select_demand(forecast, as_of=run.as_of, days_ahead=run.days_ahead, metric=run.metric)
    asked = horizon.select(trimmed_warehouse("fc").alias("warehouse"), "target_date").distinct()
    latest = (
        values.where(F.col("target_date").between(F.lit(run.horizon[0]), F.lit(run.horizon[-1])))
        .groupBy("warehouse", "target_date")
        .agg(F.max(F.struct("forecast_date", "value")).alias("last"))
        .select("warehouse", "target_date", F.col("last.value").alias("forecast"), F.date_diff("target_date", "last.forecast_date").alias("lead"))
    )
    packages = landed.where(F.col("ship_day") < F.lit(run.as_of)).groupBy(
        trimmed_warehouse().alias("warehouse"), F.col("ship_day").alias("target_date")).agg(F.count_distinct(package_key()).alias("n"))
    # A warehouse without items shipped nothing on days on which others did.
    days = packages.select("target_date").distinct()
    shipped = (
        values.select("warehouse", "target_date").distinct().join(days, "target_date")
        .join(packages, ["warehouse", "target_date"], "left")
        .select("warehouse", "target_date", F.coalesce("n", F.lit(0)).alias("shipped"))
    )
    reserved = latest.join(error_bounds(values, shipped), ["warehouse", "lead"]).withColumn(
        "reserve", F.ceil(F.col("forecast") * F.col("ratio")).cast("long"))

    history = landed.where(F.col("ship_day") <= F.lit(max(run.sample_days)))
    mix = M.daily_mix(history, read_table(spark, root, "option_groups"), warehouse=None, legal_entity=run.legal_entity, by=("warehouse", "ship_day"))
    target = Window.partitionBy("warehouse", "target_date")
    used = (
        D.with_sample_date(reserved, as_of=run.as_of).withColumn("weekday", F.weekday("sample_date"))
        .join(mix.where("p is not null").withColumn("weekday", F.weekday("ship_day")), ["warehouse", "weekday"])
        .where("ship_day <= sample_date")
        .withColumn("history_day", F.max("ship_day").over(target))
        .where("ship_day = history_day")
    )
    parts = apportion(used, "reserve", "sub_total", ["warehouse", "target_date"], "ship_option_group")
    path = path or run_dir(spark, "capacity")
    parts = parts.select("warehouse", "target_date", "forecast", "reserve", "ship_option_group", "nb_packages")
    parts.write.parquet(f"{path}/reserved")
    parts = spark.read.schema(parts.schema).parquet(f"{path}/reserved")
    asked.join(parts, ["warehouse", "target_date"], "left_anti").write.parquet(f"{path}/unreserved")
    return parts


def plan_error_causes(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Every past plan's error per speed label, split into four causes that add up to it.

    A plan takes the forecast published on its day and the mix of the run's warehouse on the
    sample date. It errs by the forecast volume, by packages per shipment, by the borrowed mix
    and by what changed in the warehouse's own mix since the sample date.
    """
    items = read_table(spark, root, "shipment_items")
    label, label_of = F.col("ship_option_group"), F.col("label")
    # The mix of a warehouse's day is one row with at most six labels.
    mix = warehouse_daily_mix(spark, root, run).groupBy("warehouse", "ship_day").agg(
        F.collect_list(F.struct(label.alias("label"), "p", "sub_total")).alias("mix"), F.sum("sub_total").alias("total")).where("total > 0")
    shipments = items.groupBy(trimmed_warehouse().alias("warehouse"), F.col("ship_day").alias("target_date")).agg(
        F.count_distinct("fulfillment_shipment_id").alias("shipments"))
    cases = daily_values(read_table(spark, root, "demand_forecast"), run.metric).where(
        F.col("forecast_date").between(F.lit(run.backfill_start), F.lit(run.history_end))
        & F.col("target_date").between(F.col("forecast_date"), F.least(F.date_add("forecast_date", run.days_ahead), F.lit(run.history_end))))
    cases = D.with_sample_date(cases.withColumnRenamed("forecast_date", "as_of"), as_of=F.col("as_of"))
    site = mix.where(F.col("warehouse") == F.lit(run.warehouse)).select(F.col("ship_day").alias("sample_date"), F.col("mix").alias("site_mix"))
    own = mix.select("warehouse", F.col("ship_day").alias("sample_date"), F.col("mix").alias("own_mix"))
    actual = mix.select("warehouse", F.col("ship_day").alias("target_date"), F.col("mix").alias("actual_mix"), "total")
    mixes = ["site_mix", "own_mix", "actual_mix"]
    labels = F.array_distinct(F.concat(*[F.transform(m, lambda x: x["label"]) for m in mixes]))

    def of(name: str, field: str):
        """The label's value in a mix, 0 where it has none."""
        return F.coalesce(F.get(F.filter(name, lambda x: x["label"].eqNullSafe(label_of)), F.lit(0))[field], F.lit(0))

    site_p, own_p, actual_p = (of(m, "p") for m in mixes)
    value, shipments_n, total = F.col("value"), F.col("shipments"), F.col("total")
    return (
        cases.join(actual, ["warehouse", "target_date"]).join(own, ["warehouse", "sample_date"]).join(site, "sample_date")
        .join(shipments, ["warehouse", "target_date"])
        .withColumn("label", F.explode(labels))
        .select(
            "as_of", "warehouse", "target_date", label_of.alias("ship_option_group"),
            (value * site_p).alias("planned"), of("actual_mix", "sub_total").cast("long").alias("actual"),
            ((value - shipments_n) * site_p).alias("volume_error"), ((shipments_n - total) * site_p).alias("package_error"),
            (total * (site_p - own_p)).alias("site_error"), (total * (own_p - actual_p)).alias("change_error"),
        )
    )


# Reference SQL (DuckDB dialect) for the standard run, over views named after the input tables.

_VALUES_SQL = """
SELECT rtrim(fc) AS warehouse, target_date, forecast_date, max(metric_value) AS value
FROM demand_forecast WHERE metric_name = 'Forecasted Customer Shipments' AND metric_value IS NOT NULL GROUP BY ALL
"""

CAPACITY_RESERVATION_SQL = f"""
WITH v AS (SELECT *, target_date - forecast_date AS lead FROM ({_VALUES_SQL}) WHERE forecast_date <= DATE '2026-03-20'),
items AS (SELECT * FROM shipment_items WHERE CAST(loaded_at AS DATE) <= DATE '2026-03-20'),
ratios AS (
  SELECT warehouse, lead, row_number() OVER w AS k, count(*) OVER (PARTITION BY warehouse, lead) AS n, ratio
  FROM (SELECT v.warehouse, lead, (SELECT count(DISTINCT fulfillment_shipment_id || package_id) FROM items
                                   WHERE rtrim(warehouse_id) = v.warehouse AND ship_day = target_date) / value AS ratio
        FROM v WHERE value > 0 AND target_date < DATE '2026-03-20' AND target_date IN (SELECT ship_day FROM items))
  WINDOW w AS (PARTITION BY warehouse, lead ORDER BY ratio)
),
bounds AS (SELECT warehouse, lead, min(ratio) AS ratio FROM ratios WHERE 10 * k >= 9 * (n + 1) GROUP BY ALL),
asked AS (
  SELECT warehouse, target_date, value AS forecast, CAST(ceil(value * ratio) AS BIGINT) AS reserve
  FROM (SELECT * FROM v WHERE target_date BETWEEN DATE '2026-03-20' AND DATE '2026-03-23'
        QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY warehouse, target_date)) JOIN bounds USING (warehouse, lead)
),
mix AS (
  SELECT warehouse, ship_day, label, count(DISTINCT package_key) AS n
  FROM ({OUTBOUND_MATCHED_ITEMS_SQL}) WHERE legal_entity_id = 407 AND CAST(loaded_at AS DATE) <= DATE '2026-03-20' GROUP BY ALL
),
days AS (SELECT warehouse, ship_day, sum(n) AS total FROM mix GROUP BY ALL HAVING total > 0),
parts AS (
  SELECT a.*, label, CAST(reserve * n // total AS BIGINT) AS down, reserve * n % total AS rest
  FROM asked a JOIN days d ON d.warehouse = a.warehouse AND isodow(d.ship_day) = isodow(target_date)
    AND d.ship_day <= DATE '2026-03-08' + CAST(isodow(target_date) AS INTEGER)
  JOIN mix m ON m.warehouse = d.warehouse AND m.ship_day = d.ship_day
  QUALIFY d.ship_day = max(d.ship_day) OVER (PARTITION BY a.warehouse, target_date)
)
SELECT warehouse, target_date, forecast, reserve, label AS ship_option_group,
       down + CASE WHEN row_number() OVER (PARTITION BY warehouse, target_date ORDER BY rest DESC, label NULLS LAST)
                        <= reserve - sum(down) OVER (PARTITION BY warehouse, target_date) THEN 1 ELSE 0 END AS nb_packages
FROM parts
"""

PLAN_ERROR_CAUSES_SQL = f"""
WITH m AS (SELECT *, sum(sub_total) OVER (PARTITION BY warehouse, ship_day) AS total FROM ({WAREHOUSE_DAILY_MIX_SQL}) QUALIFY total > 0),
d AS (SELECT DISTINCT warehouse, ship_day, total FROM m),
cases AS (
  SELECT v.warehouse, forecast_date AS as_of, target_date, value, a.total,
         CAST(date_trunc('week', forecast_date) AS DATE) - 8 + CAST(isodow(target_date) AS INTEGER) AS sample_date,
         (SELECT count(DISTINCT fulfillment_shipment_id) FROM shipment_items WHERE rtrim(warehouse_id) = v.warehouse AND ship_day = target_date) AS s
  FROM ({_VALUES_SQL}) v JOIN d a ON a.warehouse = v.warehouse AND a.ship_day = target_date
  WHERE forecast_date BETWEEN DATE '2026-01-12' AND DATE '2026-03-29' AND target_date BETWEEN forecast_date AND forecast_date + 3
    AND target_date <= DATE '2026-03-29'
),
kept AS (
  SELECT c.* FROM cases c JOIN d o ON o.warehouse = c.warehouse AND o.ship_day = sample_date JOIN d z ON z.warehouse = 'ZQH1' AND z.ship_day = sample_date
),
x AS (
  SELECT warehouse, as_of, target_date, value, total, s, label, sum(h) AS h, sum(w) AS w, sum(a) AS a, sum(n) AS n FROM (
    SELECT k.*, ship_option_group AS label, p AS h, 0 AS w, 0 AS a, 0 AS n FROM kept k JOIN m ON m.warehouse = 'ZQH1' AND ship_day = sample_date
    UNION ALL SELECT k.*, ship_option_group, 0, p, 0, 0 FROM kept k JOIN m ON m.warehouse = k.warehouse AND ship_day = sample_date
    UNION ALL SELECT k.*, ship_option_group, 0, 0, p, sub_total FROM kept k JOIN m ON m.warehouse = k.warehouse AND ship_day = target_date
  ) c GROUP BY ALL
)
SELECT as_of, warehouse, target_date, label AS ship_option_group, value * h AS planned, CAST(n AS BIGINT) AS actual,
       (value - s) * h AS volume_error, (s - total) * h AS package_error, total * (h - w) AS site_error, total * (w - a) AS change_error
FROM x
"""
