"""Plans over all warehouses, and how well plans and mix rules fit what was shipped.

Every job scans shipment history or plan output once and works on daily totals after
that: a handful of rows per warehouse and day, which windows and joins can take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipplan.functions import cutoff_time, half_even, package_key, speed_label, trimmed_warehouse
from shipplan.operators import demand as D
from shipplan.operators import mix as M
from shipplan.operators.report import run_date
from shipplan.plans.mix import OUTBOUND_MATCHED_ITEMS_SQL, WAREHOUSE_DAILY_MIX_SQL, warehouse_daily_mix
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_table

#: Warehouse, run date and rerun number in a run's title.
RUN_TITLE = r"\Aplan-([^-]+)-([0-9]{4}-[0-9]{2}-[0-9]{2})(?:-r([1-9][0-9]*))?\z"


def report_rows(plan: DataFrame, run: RunSettings) -> DataFrame:
    """Plan rows of the run's scenario on their plan's report days, with ``warehouse``, ``version`` and ``day``.

    A plan covers its run date and the days after it up to ``days_ahead`` days in all. Versions
    order the plans of a warehouse: a later run date, then a higher rerun number, is newer.
    """
    title = [F.regexp_extract("simulation_title", RUN_TITLE, i) for i in (1, 2, 3)]
    version = F.struct(
        F.try_to_date(title[1], "yyyy-MM-dd").alias("run_date"),
        F.coalesce(title[2].try_cast("decimal(38,0)"), F.lit(0)).alias("rerun"),
    )
    return (
        plan.where((F.col("scenario_id") == F.lit(run.scenario)) & F.col("simulation_title").rlike(RUN_TITLE))
        .select("*", title[0].alias("warehouse"), version.alias("version"), F.to_date("cpt_datetime").alias("day"))
        .where(F.date_diff("day", "version.run_date").between(0, run.days_ahead - 1))
    )


def network_carrier_plan(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Packages each carrier collects per day and sort code, from the newest plan of each warehouse and day."""
    totals = report_rows(read_table(spark, root, "plan_output"), run).groupBy("warehouse", "day", "version", "carrier", "sort_code").agg(
        F.sum("nb_packages").alias("nb_packages")
    )
    newest = F.max("version").over(Window.partitionBy("warehouse", "day"))
    return (
        totals.withColumn("newest", newest)
        .where(F.col("version") == F.col("newest"))
        .groupBy("day", "carrier", "sort_code")
        .agg(F.sum("nb_packages").alias("nb_packages"), F.count(F.lit(1)).alias("n_warehouses"))
    )


def carrier_change_notice(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """What each plan changes in the carriers' collections, against the plan before it for the same day.

    A cell is a day's carrier, sort code and cut-off time. Each plan's cells are its own state and
    the earlier state of the next plan, so one grouping puts both side by side. The changes are
    written to ``path``, in a folder for each carrier.
    """
    cell = ["day", "carrier", "sort_code", "cpt_time"]
    rows = report_rows(read_table(spark, root, "plan_output"), run).withColumn("cpt_time", cutoff_time())
    cells = rows.groupBy("simulation_title", "warehouse", "version", *cell).agg(F.sum("nb_packages").alias("n"))
    plans = cells.select("simulation_title", "warehouse", "version", "day").distinct()
    following = F.lead("simulation_title").over(Window.partitionBy("warehouse", "day").orderBy("version"))
    plans = plans.select("simulation_title", "day", following.alias("next_title"))
    cells = cells.where("n is not null").join(plans, ["simulation_title", "day"])
    states = F.array(
        F.struct(F.col("simulation_title"), F.lit(None).cast("long").alias("before"), F.col("n").alias("after")),
        F.struct(F.col("next_title").alias("simulation_title"), F.col("n").alias("before"), F.lit(None).cast("long").alias("after")),
    )
    changes = (
        cells.select("warehouse", *cell, F.inline(states))
        .where("simulation_title is not null")
        .groupBy("simulation_title", "warehouse", *cell)
        .agg(F.max("before").alias("packages_before"), F.max("after").alias("packages_after"))
        .where("not packages_before <=> packages_after")
    )
    path = path or run_dir(spark, "carrier-changes")
    changes.withColumn("notice_for", F.col("carrier")).hint("rebalance", "notice_for").write.partitionBy("notice_for").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def plan_vs_shipped(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Planned packages of every run, scenario and report day beside the forecast known then and those shipped.

    ``shipped`` is 0 where only other warehouses shipped that day and null where history
    has no item at all; ``error`` is planned minus shipped.
    """
    plan = read_table(spark, root, "plan_output").withColumn("run_date", run_date()).where("run_date is not null")
    offset = F.date_diff(F.to_date("cpt_datetime"), F.col("run_date"))
    days = F.array(*[
        F.struct(F.date_add("run_date", k).alias("day"), F.col(f"day_{k}").alias("planned")) for k in range(run.days_ahead)
    ])
    planned = (
        plan.groupBy("simulation_title", "scenario_id", "run_date")
        .agg(*[F.sum(F.when(offset == k, F.col("nb_packages"))).alias(f"day_{k}") for k in range(run.days_ahead)])
        .select("simulation_title", "scenario_id", "run_date", F.inline(days))
        .withColumn("warehouse", F.split_part("simulation_title", F.lit("-"), F.lit(2)))
    )
    values = (
        read_table(spark, root, "demand_forecast")
        .where((F.col("metric_name") == F.lit(run.metric)) & F.col("metric_value").isNotNull())
        .groupBy(trimmed_warehouse("fc").alias("warehouse"), F.col("target_date").alias("day"), "forecast_date")
        .agg(F.max("metric_value").alias("value"))
    )
    # Runs share their forecasts, so vintages are searched once per warehouse, run date and day.
    asked = planned.select("warehouse", "run_date", "day").distinct()
    known = (
        asked.join(values, ["warehouse", "day"])
        .where("forecast_date <= run_date")
        .groupBy("warehouse", "run_date", "day")
        .agg(F.max_by("value", "forecast_date").alias("forecast"))
    )
    shipped = (
        read_table(spark, root, "shipment_items")
        .groupBy(trimmed_warehouse().alias("warehouse"), F.col("ship_day").alias("day"))
        .agg(F.count_distinct(package_key()).alias("shipped"))
    )
    open_days = shipped.select("day", F.lit(0).cast("long").alias("none")).distinct()
    return (
        planned.join(known, ["warehouse", "run_date", "day"], "left")
        .join(shipped, ["warehouse", "day"], "left")
        .join(open_days, "day", "left")
        .withColumn("shipped", F.coalesce("shipped", "none"))
        .select(
            "simulation_title", "scenario_id", "day", "warehouse", "planned", "forecast", "shipped",
            (F.col("planned") - F.col("shipped")).alias("error"),
        )
    )


def mix_rule_backtest(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Mean error per warehouse of three rules that predict a day's speed mix from earlier same weekdays.

    The rules pool last week's day, the last four weeks' days or all earlier ones. An error is
    half the summed absolute difference of the shares: 0 for the same mix, 1 for disjoint ones.
    Only days with packages both then and a week before count, so all rules face the same days.
    """
    counts = warehouse_daily_mix(spark, root, run).select("warehouse", "ship_day", F.col("ship_option_group").alias("label"), "sub_total")
    # Each day gets a row for every label its warehouse ever had, at most six.
    labels = F.collect_set(F.struct("label")).over(Window.partitionBy("warehouse"))
    found = F.filter("found", lambda x: x["label"].eqNullSafe(F.col("label")))
    grid = (
        counts.withColumn("labels", labels)
        .groupBy("warehouse", "ship_day")
        .agg(F.first("labels").alias("labels"), F.collect_list(F.struct("label", "sub_total")).alias("found"))
        .select("warehouse", "ship_day", "found", F.inline("labels"))
        .withColumn("n", F.coalesce(F.get(found, F.lit(0))["sub_total"], F.lit(0)))
        .withColumn("day_number", F.unix_date("ship_day"))
    )
    past = Window.partitionBy("warehouse", "label", F.weekday("ship_day")).orderBy("day_number")
    spans = {"last_week": -7, "four_weeks": -28, "all_weeks": Window.unboundedPreceding}
    day = Window.partitionBy("warehouse", "ship_day")
    pooled = grid.select("*", *[F.coalesce(F.sum("n").over(past.rangeBetween(first, -7)), F.lit(0)).alias(rule) for rule, first in spans.items()])
    shares = pooled.select(
        "warehouse", "ship_day", *[F.try_divide(F.col(c), F.sum(c).over(day)).alias(c) for c in ("n", *spans)]
    ).where("n is not null and last_week is not null")
    errors = shares.groupBy("warehouse", "ship_day").agg(*[(F.sum(F.abs(F.col(rule) - F.col("n"))) / 2).alias(rule) for rule in spans])
    each = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("error")) for rule in spans])
    return (
        errors.select("warehouse", F.inline(each))
        .groupBy("warehouse", "rule")
        .agg(F.count(F.lit(1)).alias("n_days"), F.avg("error").alias("mean_error"))
    )


def shipping_method_plan(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """Packages per shipping method, warehouse, horizon day and speed label, from what was known on ``as_of``.

    The latest forecast of a warehouse's day is split like the packages of its sample date or,
    if the warehouse shipped none then, of the nearest earlier same weekday with packages. The
    plan goes to ``<path>/plan``; forecast days without history or value go to ``<path>/unplanned``.
    """
    forecast = read_table(spark, root, "demand_forecast").where(F.col("forecast_date") <= F.lit(run.as_of))
    asked = (
        D.select_demand(forecast, as_of=run.as_of, days_ahead=run.days_ahead, metric=run.metric)
        .groupBy(trimmed_warehouse("fc").alias("warehouse"), "target_date", "forecast_date")
        .agg(F.max("metric_value").alias("value"))
        .groupBy("warehouse", "target_date")
        .agg(F.max_by("value", F.when(F.col("value").isNotNull(), F.col("forecast_date"))).alias("value"))
    )
    asked = D.with_sample_date(asked, as_of=run.as_of).drop("sample_weekday")
    landed = read_table(spark, root, "shipment_items").where(
        (F.to_date("loaded_at") <= F.lit(run.as_of)) & (F.col("ship_day") <= F.lit(max(run.sample_days)))
    )
    matched = M.matched_items(
        landed, read_table(spark, root, "option_groups"), legal_entity=run.legal_entity, group_types=run.group_types
    )
    counts = (
        matched.where("package_key is not null")
        .groupBy("warehouse", "ship_day", speed_label("group_name").alias("ship_option_group"), "pkg_ship_method")
        .agg(F.count_distinct("package_key").alias("n"))
        .withColumn("weekday", F.weekday("ship_day"))
    )
    target = Window.partitionBy("warehouse", "target_date")
    used = (
        asked.where("value is not null").withColumn("weekday", F.weekday("sample_date"))
        .join(counts, ["warehouse", "weekday"])
        .where("ship_day <= sample_date")
        .withColumn("history_day", F.max("ship_day").over(target))
        .where("ship_day = history_day")
    )
    plan = used.select(
        "warehouse", "target_date", "history_day", "ship_option_group", "pkg_ship_method",
        half_even(F.col("value") * (F.col("n") / F.sum("n").over(target))).alias("nb_packages"),
    )
    path = path or run_dir(spark, "method-plan")
    plan.write.parquet(f"{path}/plan")
    plan = spark.read.schema(plan.schema).parquet(f"{path}/plan")
    asked.join(plan, ["warehouse", "target_date"], "left_anti").write.parquet(f"{path}/unplanned")
    return plan


# Reference SQL (DuckDB dialect) for the standard run, over views named after the
# input tables. Tests compare the jobs above with these.

NETWORK_CARRIER_PLAN_SQL = r"""
WITH t AS (
  SELECT *, regexp_extract(simulation_title, '^plan-([^-]+)-(\d{4}-\d{2}-\d{2})(-r([1-9]\d*))?$', ['w', 'd', 'r', 'n']) AS k
  FROM plan_output WHERE scenario_id = 'scenario'
),
r AS (
  SELECT k.w AS w, TRY_CAST(k.d AS DATE) AS d, coalesce(TRY_CAST(k.n AS BIGINT), 0) AS n,
         CAST(cpt_datetime AS DATE) AS day, carrier, sort_code, nb_packages
  FROM t WHERE k.w <> ''
)
SELECT day, carrier, sort_code, CAST(sum(nb_packages) AS BIGINT) AS nb_packages, count(DISTINCT w) AS n_warehouses
FROM (SELECT * FROM r WHERE day BETWEEN d AND d + 2 QUALIFY rank() OVER (PARTITION BY w, day ORDER BY d DESC, n DESC) = 1)
GROUP BY day, carrier, sort_code
"""

PLAN_VS_SHIPPED_SQL = r"""
WITH p AS (
  SELECT *, TRY_CAST(regexp_extract(simulation_title, '^[^-]*-[^-]*-(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d,
         split_part(simulation_title, '-', 2) AS w
  FROM plan_output
),
runs AS (
  SELECT DISTINCT simulation_title, scenario_id, d, w, d + CAST(k AS INTEGER) AS day FROM p, range(3) t(k) WHERE d IS NOT NULL
),
s AS (
  SELECT runs.*,
    (SELECT CAST(sum(nb_packages) AS BIGINT) FROM p WHERE p.simulation_title = runs.simulation_title
      AND p.scenario_id = runs.scenario_id AND CAST(cpt_datetime AS DATE) = runs.day) AS planned,
    (SELECT max(struct_pack(f := forecast_date, v := metric_value)).v FROM demand_forecast
      WHERE metric_name = 'Forecasted Customer Shipments' AND metric_value IS NOT NULL
      AND rtrim(fc) = runs.w AND target_date = runs.day AND forecast_date <= runs.d) AS forecast,
    CASE WHEN day IN (SELECT ship_day FROM shipment_items) THEN
      (SELECT count(DISTINCT fulfillment_shipment_id || package_id) FROM shipment_items
        WHERE rtrim(warehouse_id) = runs.w AND ship_day = runs.day) END AS shipped
  FROM runs
)
SELECT simulation_title, scenario_id, day, w AS warehouse, planned, forecast, shipped, planned - shipped AS error FROM s
"""

MIX_RULE_BACKTEST_SQL = f"""
WITH m AS ({WAREHOUSE_DAILY_MIX_SQL}),
t AS (SELECT warehouse, ship_day, sum(sub_total) AS total FROM m GROUP BY ALL HAVING total > 0),
d AS (SELECT b.* FROM t b JOIN t a ON a.warehouse = b.warehouse AND a.ship_day = b.ship_day - 7),
rules(rule, most) AS (VALUES ('last_week', 7), ('four_weeks', 28), ('all_weeks', 1000000)),
predicted AS (
  SELECT rule, d.warehouse, d.ship_day, m.ship_option_group AS label,
         sum(sub_total) / sum(sum(sub_total)) OVER (PARTITION BY rule, d.warehouse, d.ship_day) AS q
  FROM rules, d JOIN m ON m.warehouse = d.warehouse AND m.ship_day < d.ship_day AND (d.ship_day - m.ship_day) % 7 = 0
  WHERE d.ship_day - m.ship_day <= most GROUP BY rule, d.warehouse, d.ship_day, m.ship_option_group
),
actual AS (SELECT rule, warehouse, ship_day, ship_option_group AS label, p FROM rules, m JOIN d USING (warehouse, ship_day)),
parts AS (SELECT *, 0 AS p FROM predicted UNION ALL SELECT rule, warehouse, ship_day, label, 0, p FROM actual),
gaps AS (SELECT rule, warehouse, ship_day, label, abs(sum(q) - sum(p)) AS gap FROM parts GROUP BY ALL),
errors AS (SELECT rule, warehouse, ship_day, sum(gap) / 2 AS error FROM gaps GROUP BY ALL)
SELECT warehouse, rule, count(*) AS n_days, avg(error) AS mean_error FROM errors GROUP BY ALL
"""

SHIPPING_METHOD_PLAN_SQL = f"""
WITH v AS (
  SELECT rtrim(fc) AS warehouse, target_date, max(struct_pack(f := forecast_date, v := metric_value)).v AS value
  FROM demand_forecast
  WHERE metric_name = 'Forecasted Customer Shipments' AND metric_value IS NOT NULL
    AND forecast_date <= DATE '2026-03-20' AND target_date BETWEEN DATE '2026-03-20' AND DATE '2026-03-23'
  GROUP BY ALL
),
c AS (
  SELECT warehouse, ship_day, label, pkg_ship_method, count(DISTINCT package_key) AS n
  FROM ({OUTBOUND_MATCHED_ITEMS_SQL})
  WHERE legal_entity_id = 407 AND CAST(loaded_at AS DATE) <= DATE '2026-03-20' GROUP BY ALL HAVING n > 0
),
h AS (
  SELECT v.*, (SELECT max(ship_day) FROM c WHERE c.warehouse = v.warehouse AND isodow(ship_day) = isodow(target_date)
               AND ship_day <= DATE '2026-03-08' + CAST(isodow(target_date) AS INTEGER)) AS history_day
  FROM v
)
SELECT h.warehouse, target_date, history_day, label AS ship_option_group, pkg_ship_method,
       CAST(round_even(value * (n / sum(n) OVER (PARTITION BY h.warehouse, target_date)), 0) AS BIGINT) AS nb_packages
FROM h JOIN c ON c.warehouse = h.warehouse AND c.ship_day = h.history_day
"""

CARRIER_CHANGE_NOTICE_SQL = r"""
WITH t AS (
  SELECT *, regexp_extract(simulation_title, '^plan-([^-]+)-(\d{4}-\d{2}-\d{2})(-r([1-9]\d*))?$', ['w', 'd', 'r', 'n']) AS k
  FROM plan_output WHERE scenario_id = 'scenario'
),
r AS (
  SELECT simulation_title AS title, k.w AS w, TRY_CAST(k.d AS DATE) AS d, coalesce(TRY_CAST(k.n AS BIGINT), 0) AS n,
         CAST(cpt_datetime AS DATE) AS day, carrier, sort_code, strftime(cpt_datetime, '%H:%M') AS cpt_time, nb_packages
  FROM t WHERE k.w <> '' AND day BETWEEN TRY_CAST(k.d AS DATE) AND TRY_CAST(k.d AS DATE) + 2
),
runs AS (
  SELECT title, w, day, lag(title) OVER (PARTITION BY w, day ORDER BY d, n) AS older FROM (SELECT DISTINCT title, w, d, n, day FROM r)
),
cells AS (
  SELECT title, day, carrier, sort_code, cpt_time, sum(nb_packages) AS n FROM r GROUP BY ALL HAVING n IS NOT NULL
),
both_sides AS (
  SELECT runs.title, w, c.* EXCLUDE (title, n), NULL AS before, n AS after FROM runs JOIN cells c ON c.title = runs.title AND c.day = runs.day
  UNION ALL SELECT runs.title, w, c.* EXCLUDE (title, n), n, NULL FROM runs JOIN cells c ON c.title = older AND c.day = runs.day
)
SELECT title AS simulation_title, w AS warehouse, day, carrier, sort_code, cpt_time,
       CAST(max(before) AS BIGINT) AS packages_before, CAST(max(after) AS BIGINT) AS packages_after
FROM both_sides GROUP BY ALL HAVING packages_before IS DISTINCT FROM packages_after
"""
