"""Demand jobs: select the horizon, measure the mix, allocate and export.

One scan of shipment history serves every sample date of a run; the mix is a
handful of rows per day and is broadcast to the demand rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipplan.operators import demand as D
from shipplan.operators import mix as M
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_demand_file, read_table, write_demand


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def horizon(spark: SparkSession, root: str, run: RunSettings) -> DataFrame:
    (forecast,) = _tables(spark, root, "demand_forecast")
    return D.select_demand(forecast, as_of=run.as_of, days_ahead=run.days_ahead, metric=run.metric)


def sampled_horizon(spark: SparkSession, root: str, run: RunSettings) -> DataFrame:
    return D.with_sample_date(horizon(spark, root, run), as_of=run.as_of)


def run_mix(spark: SparkSession, root: str, run: RunSettings, *, methods: bool = False) -> DataFrame:
    """Mix of the run's warehouse and entity on its sample days, from one history scan."""
    items, options = _tables(spark, root, "shipment_items", "option_groups")
    if methods:
        items = with_method_groups(items, read_table(spark, root, "method_groups"))
    matched = M.matched_items(
        items,
        options,
        warehouse=run.warehouse,
        legal_entity=run.legal_entity,
        days=run.sample_days,
        group_types=run.group_types,
    )
    return M.with_share(M.group_counts(matched))


def with_method_groups(items: DataFrame, methods: DataFrame) -> DataFrame:
    """Left-join items to the shipping-method mapping, as the planning query does.

    The mapping keys are made distinct first, so each item keeps exactly one row;
    no mapping column is used, so the join cannot change any count.
    """
    keys = methods.select(
        F.col("ship_method").alias("pkg_ship_method"),
        F.col("region").alias("region_id"),
        "legal_entity_id",
    ).distinct()
    return items.join(keys, ["pkg_ship_method", "region_id", "legal_entity_id"], "left")


def demand_horizon(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Distinct forecast rows of the run's metric inside the inclusive horizon."""
    return horizon(spark, root, run)


def sample_date(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Horizon rows with the history day their mix is measured on."""
    return sampled_horizon(spark, root, run)


def group_package_counts(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Distinct packages per speed label of the run's warehouse on each sample date."""
    return run_mix(spark, root, run).drop("p")


def group_mix(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Each speed label's share of its sample day's package total."""
    return run_mix(spark, root, run)


def demand_allocation(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Horizon demand split over the sample day's mix into whole packages and units."""
    return D.allocate(
        sampled_horizon(spark, root, run),
        run_mix(spark, root, run),
        units_per_package=run.units_per_package,
    )


def write_and_read_demand(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_demand(df, path)
    return read_demand_file(spark, path)


def demand_export(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Write the allocation as the tab-separated demand file; return the file read back."""
    out = D.format_demand(demand_allocation(spark, root, run))
    return write_and_read_demand(spark, out, run_dir(spark, "demand-export"))


def plan_demand(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """The whole demand run as one lazy plan, ending in the seven file columns."""
    alloc = D.allocate(
        sampled_horizon(spark, root, run),
        run_mix(spark, root, run, methods=True),
        units_per_package=run.units_per_package,
    )
    return D.format_demand(alloc)


def demand_plan_run(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """Whole demand run: horizon, sample dates, mix, allocation, demand file.

    Writes to ``path`` (replacing what was there) or to a new folder under the
    shared folder, and returns the file read back.
    """
    return write_and_read_demand(spark, plan_demand(spark, root, run), path or run_dir(spark, "demand-run"))


def allocation_rounding_gap(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """How far each demand row's rounded parts are from its forecast value."""
    return D.rounding_gap(
        sampled_horizon(spark, root, run), run_mix(spark, root, run), units_per_package=run.units_per_package
    )


def horizon_demand_by_day(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Selected volume per warehouse and target day with the number of vintages."""
    return D.demand_by_day(horizon(spark, root, run))


def demand_without_history(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Horizon rows that the allocation drops because their sample date has no history."""
    return D.without_history(sampled_horizon(spark, root, run), run_mix(spark, root, run))


def sample_date_fallback(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """First earlier same-weekday day (up to eight weeks back) that has matched history."""
    items, options = _tables(spark, root, "shipment_items", "option_groups")
    weeks = 8
    days = [d - timedelta(weeks=k) for d in run.sample_days for k in range(weeks + 1)]
    matched = M.matched_items(
        items, options, warehouse=run.warehouse, legal_entity=run.legal_entity, days=days, group_types=run.group_types
    )
    return D.fallback_sample_date(sampled_horizon(spark, root, run), matched.select("ship_day"), max_weeks_back=weeks)


def warehouse_own_mix_allocation(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Allocate each warehouse's horizon demand by that warehouse's own sample-day mix.

    The standard run splits every warehouse's demand by one site's mix; here the
    mix is measured per warehouse (trailing blanks dropped) on the same sample
    days, in the same single history scan, and joined on warehouse and day.
    """
    items, options = _tables(spark, root, "shipment_items", "option_groups")
    matched = M.matched_items(
        items, options, legal_entity=run.legal_entity, days=run.sample_days, group_types=run.group_types
    )
    by = ("warehouse", "ship_day")
    mix = M.with_share(M.group_counts(matched, by=by), by=by).withColumnRenamed("warehouse", "_site")
    demand = sampled_horizon(spark, root, run).withColumn("_site", F.rtrim("fc"))
    return D.allocate(demand, mix, units_per_package=run.units_per_package, broadcast_mix=False, on=("_site",))


def allocation_backfill(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Re-run the allocation for every as_of day from backfill_start to history_end.

    One forecast scan: each forecast row belongs to the as_of days from
    ``target - days_ahead`` to ``target`` (a fixed fan-out of days_ahead + 1), and
    exact repeats are removed per as_of. One history scan: the mix of every day,
    joined on each row's own sample date. Each as_of's rows equal a single run.
    """
    forecast, items, options = _tables(spark, root, "demand_forecast", "shipment_items", "option_groups")
    first = run.backfill_start
    last = run.history_end
    wanted = forecast.where(
        (F.col("metric_name") == F.lit(run.metric))
        & F.col("target_date").between(F.lit(first), F.lit(last + timedelta(days=run.days_ahead)))
    ).select(*D.FORECAST_COLUMNS)
    per_as_of = (
        wanted.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(run.days_ahead))))
        .withColumn("as_of", F.date_sub("target_date", F.col("_k")))
        .where(F.col("as_of").between(F.lit(first), F.lit(last)))
        .drop("_k")
        .distinct()
    )
    demand = D.with_sample_date(per_as_of, as_of=F.col("as_of"))
    matched = M.matched_items(
        items,
        options,
        warehouse=run.warehouse,
        legal_entity=run.legal_entity,
        days=None,
        group_types=run.group_types,
    ).where(F.col("ship_day").between(F.lit(first - timedelta(days=13)), F.lit(last)))
    # At most six labels for each day of the backfill, so it is small enough to send to the demand.
    mix = M.with_share(M.group_counts(matched))
    return D.allocate(demand, mix, units_per_package=run.units_per_package, keep=("as_of",))


def allocation_backtest(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Packages allocated to the run's warehouse per target day and label against those shipped.

    Planned: the allocation of the run's own-warehouse demand published on as_of.
    Actual: the label counts of the run's warehouse on the target days. Both come
    from one history scan over sample and target days. The two sides are stacked
    and grouped, so a label present on one side only gets 0 on the other.
    """
    items, options = _tables(spark, root, "shipment_items", "option_groups")
    days = sorted(set(run.sample_days) | set(run.horizon))
    matched = M.matched_items(
        items, options, warehouse=run.warehouse, legal_entity=run.legal_entity, days=days,
        group_types=run.group_types,
    )
    counts = M.group_counts(matched)
    sample_mix = M.with_share(counts.where(F.col("ship_day").isin([F.lit(d) for d in run.sample_days])))
    demand = sampled_horizon(spark, root, run).where(
        (F.col("fc") == F.lit(run.warehouse)) & (F.col("forecast_date") == F.lit(run.as_of))
    )
    planned = D.allocate(demand, sample_mix, units_per_package=run.units_per_package).select(
        "target_date", "sog", F.col("nb_packages").alias("planned"), F.lit(None).cast("long").alias("actual"),
        F.lit(1).alias("_p"),
    )
    actual = counts.where(F.col("ship_day").isin([F.lit(d) for d in run.horizon])).select(
        F.col("ship_day").alias("target_date"), F.col("ship_option_group").alias("sog"),
        F.lit(None).cast("long").alias("planned"), F.col("sub_total").alias("actual"), F.lit(0).alias("_p"),
    )
    both = planned.unionByName(actual).groupBy("target_date", "sog").agg(
        F.when(F.max("_p") == 1, F.sum("planned")).otherwise(F.lit(0)).cast("long").alias("planned"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("long").alias("actual"),
    )
    return both.withColumn("error", (F.col("planned") - F.col("actual")).cast("long"))


# Reference SQL (DuckDB dialect) for the standard run, over views named after the
# input tables. Tests compare the jobs above with these.

DEMAND_HORIZON_SQL = """
SELECT DISTINCT region, org, forecast_date, target_date, fc, flow, metric_name, metric_value
FROM demand_forecast
WHERE metric_name = 'Forecasted Customer Shipments'
  AND target_date BETWEEN DATE '2026-03-20' AND DATE '2026-03-20' + 3
"""

SAMPLE_DATE_SQL = f"""
WITH h AS ({DEMAND_HORIZON_SQL}),
s AS (
  SELECT h.*,
         CAST(date_trunc('week', DATE '2026-03-20') AS DATE) - 7 + CAST(isodow(target_date) - 1 AS INTEGER)
           AS sample_date
  FROM h
)
SELECT s.*, dayname(sample_date) AS sample_weekday FROM s
"""

GROUP_PACKAGE_COUNTS_SQL = """
WITH speeds(group_name, label) AS (
  VALUES ('PREMIUM-SAME', 'SAME'), ('PREMIUM-NEXT', 'PREMIUM'), ('PREMIUM-TWO', 'PREMIUM-TWO'), ('STANDARD', 'STANDARD'),
         ('ECONOMY', 'ECONOMY')
),
speed_of_option AS (
  SELECT DISTINCT ship_option, region, label
  FROM option_groups LEFT JOIN speeds USING (group_name)
  WHERE group_type_name = 'SHIP_OPTION_GROUP_OB' AND legal_entity_id = 407
)
SELECT ship_day, label AS ship_option_group, count(DISTINCT fulfillment_shipment_id || package_id) AS sub_total
FROM shipment_items JOIN speed_of_option ON ordering_ship_option = ship_option AND region_id = region
WHERE legal_entity_id = 407 AND rtrim(warehouse_id) = 'ZQH1'
  AND ship_day IN (DATE '2026-03-09', DATE '2026-03-13', DATE '2026-03-14', DATE '2026-03-15')
GROUP BY ALL
"""

GROUP_MIX_SQL = f"""
WITH c AS ({GROUP_PACKAGE_COUNTS_SQL})
SELECT c.*,
       CASE WHEN sum(sub_total) OVER (PARTITION BY ship_day) = 0 THEN NULL
            ELSE sub_total / sum(sub_total) OVER (PARTITION BY ship_day) END AS p
FROM c
"""

DEMAND_ALLOCATION_SQL = f"""
WITH d AS ({SAMPLE_DATE_SQL}), m AS ({GROUP_MIX_SQL}),
a AS (
  SELECT d.fc AS warehouse, m.ship_option_group AS sog, d.target_date,
         CAST(round_even(d.metric_value * m.p, 0) AS BIGINT) AS nb_packages
  FROM d JOIN m ON d.sample_date = m.ship_day
)
SELECT warehouse, sog, target_date, nb_packages,
       CAST(round_even(1.0 * nb_packages, 0) AS BIGINT) AS units
FROM a
"""

DEMAND_EXPORT_SQL = f"""
WITH a AS ({DEMAND_ALLOCATION_SQL})
SELECT warehouse, sog,
       strftime(target_date, '%d') AS order_or_slam_day,
       strftime(target_date, '%m') AS order_or_slam_month,
       strftime(target_date, '%Y') AS order_or_slam_year,
       nb_packages, units
FROM a
"""

ALLOCATION_ROUNDING_GAP_SQL = f"""
WITH d AS ({SAMPLE_DATE_SQL}), m AS ({GROUP_MIX_SQL}),
a AS (
  SELECT d.region, d.org, d.forecast_date, d.target_date, d.fc, d.flow, d.metric_name, d.metric_value,
         CAST(round_even(d.metric_value * m.p, 0) AS BIGINT) AS nb
  FROM d JOIN m ON d.sample_date = m.ship_day
)
SELECT region, org, forecast_date, target_date, fc, flow, metric_name, metric_value,
       CASE WHEN metric_value IS NULL THEN NULL ELSE CAST(sum(nb) AS BIGINT) END AS allocated,
       CAST(sum(nb) AS DOUBLE) - metric_value AS gap,
       CAST(count(*) AS BIGINT) AS n_groups
FROM a
GROUP BY region, org, forecast_date, target_date, fc, flow, metric_name, metric_value
"""

HORIZON_DEMAND_BY_DAY_SQL = f"""
WITH h AS ({DEMAND_HORIZON_SQL}),
latest AS (SELECT fc, target_date, max(forecast_date) AS fd FROM h GROUP BY 1, 2)
SELECT h.fc, h.target_date,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT h.forecast_date) AS BIGINT) AS n_vintages,
       sum(h.metric_value) AS total_value,
       max(CASE WHEN h.forecast_date = l.fd THEN h.metric_value END) AS latest_value
FROM h JOIN latest l ON h.fc = l.fc AND h.target_date = l.target_date
GROUP BY 1, 2
"""

DEMAND_WITHOUT_HISTORY_SQL = f"""
WITH d AS ({SAMPLE_DATE_SQL}), m AS ({GROUP_MIX_SQL})
SELECT region, org, forecast_date, target_date, fc, flow, metric_name, metric_value, sample_date
FROM d WHERE sample_date NOT IN (SELECT ship_day FROM m)
"""

SAMPLE_DATE_FALLBACK_SQL = f"""
WITH d AS ({SAMPLE_DATE_SQL}),
days AS (
  SELECT DISTINCT i.ship_day
  FROM shipment_items i
  JOIN option_groups o
    ON i.ordering_ship_option = o.ship_option AND i.region_id = o.region
   AND i.legal_entity_id = o.legal_entity_id AND o.group_type_name = 'SHIP_OPTION_GROUP_OB'
  WHERE rtrim(i.warehouse_id) = 'ZQH1' AND i.legal_entity_id = 407
),
k AS (SELECT * FROM range(0, 9) t(k)),
hits AS (
  SELECT d.region, d.org, d.forecast_date, d.target_date, d.fc, d.flow, d.metric_name, d.metric_value,
         min(CASE WHEN days.ship_day IS NOT NULL THEN k.k END) AS weeks_back, d.sample_date
  FROM d CROSS JOIN k
  LEFT JOIN days ON days.ship_day = d.sample_date - CAST(7 * k.k AS INTEGER)
  GROUP BY d.region, d.org, d.forecast_date, d.target_date, d.fc, d.flow, d.metric_name, d.metric_value, d.sample_date
)
SELECT region, org, forecast_date, target_date, fc, flow, metric_name, metric_value,
       sample_date - CAST(7 * weeks_back AS INTEGER) AS found_date, CAST(weeks_back AS INTEGER) AS weeks_back
FROM hits
"""

_SITE_MIX_BY_DAY_SQL = """
WITH matched AS (
  SELECT i.ship_day, i.fulfillment_shipment_id || i.package_id AS package_key,
         CASE o.group_name
           WHEN 'PREMIUM-SAME' THEN 'SAME'
           WHEN 'PREMIUM-NEXT' THEN 'PREMIUM'
           WHEN 'STANDARD' THEN 'STANDARD'
           WHEN 'ECONOMY' THEN 'ECONOMY'
           WHEN 'PREMIUM-TWO' THEN 'PREMIUM-TWO'
         END AS label
  FROM shipment_items i
  JOIN (SELECT DISTINCT ship_option, region, legal_entity_id, group_name FROM option_groups
        WHERE group_type_name = 'SHIP_OPTION_GROUP_OB') o
    ON i.ordering_ship_option = o.ship_option AND i.region_id = o.region AND i.legal_entity_id = o.legal_entity_id
  WHERE rtrim(i.warehouse_id) = 'ZQH1' AND i.legal_entity_id = 407
),
c AS (SELECT ship_day, label, count(DISTINCT package_key) AS sub_total FROM matched GROUP BY 1, 2)
SELECT c.*, CASE WHEN sum(sub_total) OVER (PARTITION BY ship_day) = 0 THEN NULL
                 ELSE sub_total / sum(sub_total) OVER (PARTITION BY ship_day) END AS p
FROM c
"""

ALLOCATION_BACKFILL_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2026-01-12', DATE '2026-03-30', INTERVAL 1 DAY) t(d)
),
h AS (
  SELECT DISTINCT a.as_of, f.region, f.org, f.forecast_date, f.target_date, f.fc, f.flow, f.metric_name,
         f.metric_value
  FROM demand_forecast f JOIN days a ON f.target_date BETWEEN a.as_of AND a.as_of + 3
  WHERE f.metric_name = 'Forecasted Customer Shipments'
),
s AS (
  SELECT h.*, CAST(date_trunc('week', as_of) AS DATE) - 7 + CAST(isodow(target_date) - 1 AS INTEGER) AS sample_date
  FROM h
),
m AS ({_SITE_MIX_BY_DAY_SQL}),
a AS (
  SELECT s.as_of, s.fc AS warehouse, m.label AS sog, s.target_date,
         CAST(round_even(s.metric_value * m.p, 0) AS BIGINT) AS nb_packages
  FROM s JOIN m ON s.sample_date = m.ship_day
)
SELECT a.*, CAST(round_even(1.0 * nb_packages, 0) AS BIGINT) AS units FROM a
"""

ALLOCATION_BACKTEST_SQL = f"""
WITH d AS ({SAMPLE_DATE_SQL}),
m AS ({_SITE_MIX_BY_DAY_SQL}),
planned AS (
  SELECT d.target_date, m.label AS sog, CAST(sum(round_even(d.metric_value * m.p, 0)) AS BIGINT) AS planned
  FROM d JOIN m ON d.sample_date = m.ship_day
  WHERE d.fc = 'ZQH1' AND d.forecast_date = DATE '2026-03-20'
  GROUP BY 1, 2
),
actual AS (
  SELECT ship_day AS target_date, label AS sog, CAST(sub_total AS BIGINT) AS actual
  FROM m WHERE ship_day BETWEEN DATE '2026-03-20' AND DATE '2026-03-23'
)
SELECT coalesce(p.target_date, a.target_date) AS target_date,
       CASE WHEN p.target_date IS NULL THEN a.sog ELSE p.sog END AS sog,
       CASE WHEN p.target_date IS NULL THEN 0 ELSE p.planned END AS planned,
       coalesce(a.actual, 0) AS actual,
       CASE WHEN p.target_date IS NULL THEN 0 ELSE p.planned END - coalesce(a.actual, 0) AS error
FROM planned p FULL JOIN actual a
  ON p.target_date = a.target_date AND p.sog IS NOT DISTINCT FROM a.sog
"""

WAREHOUSE_OWN_MIX_ALLOCATION_SQL = f"""
WITH d AS ({SAMPLE_DATE_SQL}),
matched AS (
  SELECT rtrim(i.warehouse_id) AS warehouse, i.ship_day, i.fulfillment_shipment_id || i.package_id AS package_key,
         CASE o.group_name
           WHEN 'PREMIUM-SAME' THEN 'SAME'
           WHEN 'PREMIUM-NEXT' THEN 'PREMIUM'
           WHEN 'STANDARD' THEN 'STANDARD'
           WHEN 'ECONOMY' THEN 'ECONOMY'
           WHEN 'PREMIUM-TWO' THEN 'PREMIUM-TWO'
         END AS label
  FROM shipment_items i
  JOIN (SELECT DISTINCT ship_option, region, legal_entity_id, group_name FROM option_groups
        WHERE group_type_name = 'SHIP_OPTION_GROUP_OB') o
    ON i.ordering_ship_option = o.ship_option AND i.region_id = o.region AND i.legal_entity_id = o.legal_entity_id
  WHERE i.legal_entity_id = 407
    AND i.ship_day IN (DATE '2026-03-09', DATE '2026-03-13', DATE '2026-03-14', DATE '2026-03-15')
),
c AS (SELECT warehouse, ship_day, label, count(DISTINCT package_key) AS sub_total FROM matched GROUP BY 1, 2, 3),
m AS (
  SELECT c.*, CASE WHEN sum(sub_total) OVER w = 0 THEN NULL ELSE sub_total / sum(sub_total) OVER w END AS p
  FROM c WINDOW w AS (PARTITION BY warehouse, ship_day)
),
a AS (
  SELECT d.fc AS warehouse, m.label AS sog, d.target_date,
         CAST(round_even(d.metric_value * m.p, 0) AS BIGINT) AS nb_packages
  FROM d JOIN m ON d.sample_date = m.ship_day AND rtrim(d.fc) = m.warehouse
)
SELECT a.*, CAST(round_even(1.0 * nb_packages, 0) AS BIGINT) AS units FROM a
"""
