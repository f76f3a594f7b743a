"""History jobs: daily speed mixes, option counts, package sizes and their sketches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipplan.functions import package_key, speed_label, trimmed_warehouse
from shipplan.operators import mix as M
from shipplan.operators import sketches as S
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_table


def _items_options(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "shipment_items"), read_table(spark, root, "option_groups")


def _site_matched(spark: SparkSession, root: str, run: RunSettings, **kw) -> DataFrame:
    items, options = _items_options(spark, root)
    return M.matched_items(
        items, options, warehouse=run.warehouse, legal_entity=run.legal_entity, group_types=run.group_types, **kw
    )


def daily_group_mix(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Speed mix of the run's warehouse and entity on every ship day of the history."""
    return M.with_share(M.group_counts(_site_matched(spark, root, run)))


def warehouse_daily_mix(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Speed mix per warehouse (trailing blanks dropped) and ship day, for the run's entity."""
    items, options = _items_options(spark, root)
    matched = M.matched_items(items, options, legal_entity=run.legal_entity, group_types=run.group_types)
    by = ("warehouse", "ship_day")
    return M.with_share(M.group_counts(matched, by=by), by=by)


def network_daily_mix(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Speed mix of all warehouses pooled, per ship day: one distinct count over the network."""
    items, options = _items_options(spark, root)
    matched = M.matched_items(items, options, legal_entity=run.legal_entity, group_types=run.group_types)
    return M.with_share(M.group_counts(matched))


def weekday_mix_profile(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Mix of the run's warehouse pooled per weekday: daily package counts summed over
    every day of that weekday in the history, then shared out."""
    pooled = daily_group_mix(spark, root, run).groupBy(
        F.date_format("ship_day", "EEEE").alias("weekday"), "ship_option_group"
    ).agg(F.sum("sub_total").cast("long").alias("sub_total"), F.count(F.lit(1)).alias("n_days"))
    return M.with_share(pooled, by=("weekday",)).select("weekday", "ship_option_group", "sub_total", "p", "n_days")


def weekly_mix_drift(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Change of each label's share against the same weekday one week earlier.

    Covers days that have rows when the day a week before has rows too, and labels present
    on either; a label that is absent on one of them has a share of 0 there. Every row of
    the daily mix is sent to its own day and to the one a week later and both meet there,
    so the history is read once.
    """
    now = F.lit(0)
    sent = daily_group_mix(spark, root, run).withColumn("lag", F.explode(F.array(now, F.lit(7))))
    day, is_now = F.date_add("ship_day", F.col("lag")), F.col("lag") == now
    shares = sent.groupBy(day.alias("ship_day"), "ship_option_group").agg(
        F.coalesce(F.max(F.when(is_now, F.col("p"))), F.lit(0.0)).alias("p_now"),
        F.coalesce(F.max(F.when(~is_now, F.col("p"))), F.lit(0.0)).alias("p_prev"),
        F.max(is_now).alias("has_now"),
        F.max(~is_now).alias("has_prev"),
    )
    over_day = Window.partitionBy("ship_day")
    both = shares.withColumn("both", F.max("has_now").over(over_day) & F.max("has_prev").over(over_day)).where("both")
    return both.select("ship_day", "ship_option_group", "p_now", "p_prev", (F.col("p_now") - F.col("p_prev")).alias("delta"))


def trailing_mix_4w(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *,
    first_day: date = date(2026, 2, 2), last_day: date = date(2026, 3, 29),
) -> DataFrame:
    """For each calendar day of a range, the mix pooled over the four previous same weekdays.

    Each daily count is sent forward to the four days one to four weeks later (a
    fixed fan-out of four), summed there per label and shared out.
    """
    weeks = F.array(*[F.lit(7 * k) for k in range(1, 5)])
    ahead = daily_group_mix(spark, root, run).withColumn("lag", F.explode(weeks))
    pooled = (
        ahead.withColumn("day", F.date_add("ship_day", F.col("lag")))
        .where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("day", "ship_option_group")
        .agg(F.sum("sub_total").cast("long").alias("sub_total"))
    )
    return M.with_share(pooled, by=("day",))


def entity_mix_comparison(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """The run's sample-day mix computed separately for every legal entity of its warehouse."""
    items, options = _items_options(spark, root)
    site = M.filter_items(items, warehouse=run.warehouse, days=run.sample_days).where(
        F.col("legal_entity_id").isNotNull()
    )
    matched = M.matched_items(site, options, group_types=run.group_types)
    by = ("legal_entity_id", "ship_day")
    return M.with_share(M.group_counts(matched, by=by), by=by).select(
        "legal_entity_id", "ship_day", "ship_option_group", "sub_total", "p"
    )


def option_package_counts(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Distinct packages per raw group name and ordering option, ``lag_days`` before as_of."""
    day = run.as_of - timedelta(days=run.lag_days)
    return M.option_counts(_site_matched(spark, root, run, days=[day]))


def option_mix_history(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Distinct packages per ship day, raw group name and ordering option."""
    return M.option_counts(_site_matched(spark, root, run), by=("ship_day",)).select(
        "ship_day", "ship_option_group", "ordering_ship_option", "sub_total"
    )


def package_size_profile(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Items and units per package by speed label and ship day."""
    return M.package_sizes(_site_matched(spark, root, run))


def units_per_package_factor(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Observed units per package of each warehouse over the whole history.

    This is the figure behind ``units_per_package`` of the demand file. Rows with a NULL
    package key are left out; a key that occurs on several days is one package.
    """
    keyed = read_table(spark, root, "shipment_items").select(
        trimmed_warehouse().alias("warehouse"), package_key().alias("package_key"), "quantity"
    ).where(F.col("package_key").isNotNull())
    counts = keyed.groupBy("warehouse").agg(
        F.count_distinct("package_key").alias("n_packages"), F.sum("quantity").cast("long").alias("units")
    )
    return counts.withColumn("factor", F.col("units") / F.col("n_packages"))


def mix_exponential_smoothing(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Exponentially smoothed share (alpha 0.3) per weekday and label across the history."""
    return M.smoothed_weekday_mix(daily_group_mix(spark, root, run), alpha=0.3)


def group_label_map(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """The outbound option-to-label mapping used by the mix."""
    return M.label_map(read_table(spark, root, "option_groups"), run.group_types)


def approx_group_package_counts(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Sketch-based distinct packages per warehouse, ship day and speed label."""
    items, options = _items_options(spark, root)
    matched = M.matched_items(items, options, legal_entity=run.legal_entity, group_types=run.group_types)
    return S.approx_distinct(
        matched,
        ["warehouse", "ship_day", speed_label("group_name").alias("ship_option_group")],
        "package_key",
        "approx_sub_total",
    )


def approx_daily_packages(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Sketch-based distinct packages per warehouse and day, all options and entities."""
    items = read_table(spark, root, "shipment_items").select(
        trimmed_warehouse().alias("warehouse"), "ship_day", package_key().alias("package_key")
    )
    return S.approx_distinct(items, ["warehouse", "ship_day"], "package_key", "approx_packages")


def package_size_quantiles(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Approximate quantiles of items per package for each speed label.

    Item rows are first counted per (label, package key), a map-side combined
    aggregation; the quantile sketch then runs over those per-package counts.
    """
    matched = _site_matched(spark, root, run).where(F.col("package_key").isNotNull())
    per_package = matched.groupBy(speed_label("group_name").alias("ship_option_group"), "package_key").agg(
        F.count(F.lit(1)).alias("n_items")
    )
    return S.quantiles(per_package, ["ship_option_group"], "n_items", "n_packages")


def frequent_ship_options(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Ordering options (NULL included) with at least 1% of shipped-item rows."""
    items = read_table(spark, root, "shipment_items").select("ordering_ship_option")
    return S.frequent_values(items, "ordering_ship_option", 0.01)


# Reference SQL (DuckDB dialect) for the standard run, over views named after the
# input tables. Tests compare the jobs above with these.

LABEL_CASE_SQL = """CASE group_name
         WHEN 'PREMIUM-SAME' THEN 'SAME'
         WHEN 'PREMIUM-NEXT' THEN 'PREMIUM'
         WHEN 'STANDARD' THEN 'STANDARD'
         WHEN 'ECONOMY' THEN 'ECONOMY'
         WHEN 'PREMIUM-TWO' THEN 'PREMIUM-TWO'
       END"""

OUTBOUND_MATCHED_ITEMS_SQL = f"""
SELECT i.*, rtrim(i.warehouse_id) AS warehouse, o.group_name,
       i.fulfillment_shipment_id || i.package_id AS package_key,
       {LABEL_CASE_SQL} AS label
FROM shipment_items i
JOIN (SELECT DISTINCT ship_option, region, legal_entity_id, group_name FROM option_groups
      WHERE group_type_name = 'SHIP_OPTION_GROUP_OB') o
  ON i.ordering_ship_option = o.ship_option AND i.region_id = o.region
 AND i.legal_entity_id = o.legal_entity_id
"""

SITE_MATCHED_ITEMS_SQL = f"""
SELECT * FROM ({OUTBOUND_MATCHED_ITEMS_SQL}) WHERE warehouse = 'ZQH1' AND legal_entity_id = 407
"""

DAILY_GROUP_MIX_SQL = f"""
WITH c AS (
  SELECT ship_day, label AS ship_option_group, CAST(count(DISTINCT package_key) AS BIGINT) AS sub_total
  FROM ({SITE_MATCHED_ITEMS_SQL}) GROUP BY 1, 2
)
SELECT c.*, CASE WHEN sum(sub_total) OVER w = 0 THEN NULL ELSE sub_total / sum(sub_total) OVER w END AS p
FROM c WINDOW w AS (PARTITION BY ship_day)
"""

WAREHOUSE_DAILY_MIX_SQL = f"""
WITH c AS (
  SELECT warehouse, ship_day, label AS ship_option_group,
         CAST(count(DISTINCT package_key) AS BIGINT) AS sub_total
  FROM ({OUTBOUND_MATCHED_ITEMS_SQL}) WHERE legal_entity_id = 407 GROUP BY 1, 2, 3
)
SELECT c.*, CASE WHEN sum(sub_total) OVER w = 0 THEN NULL ELSE sub_total / sum(sub_total) OVER w END AS p
FROM c WINDOW w AS (PARTITION BY warehouse, ship_day)
"""

NETWORK_DAILY_MIX_SQL = f"""
WITH c AS (
  SELECT ship_day, label AS ship_option_group, CAST(count(DISTINCT package_key) AS BIGINT) AS sub_total
  FROM ({OUTBOUND_MATCHED_ITEMS_SQL}) WHERE legal_entity_id = 407 GROUP BY 1, 2
)
SELECT c.*, CASE WHEN sum(sub_total) OVER w = 0 THEN NULL ELSE sub_total / sum(sub_total) OVER w END AS p
FROM c WINDOW w AS (PARTITION BY ship_day)
"""

WEEKDAY_MIX_PROFILE_SQL = f"""
SELECT dayname(ship_day) AS weekday, ship_option_group, CAST(sum(sub_total) AS BIGINT) AS sub_total,
       sum(sub_total) / nullif(sum(sum(sub_total)) OVER (PARTITION BY dayname(ship_day)), 0) AS p,
       count(*) AS n_days
FROM ({DAILY_GROUP_MIX_SQL}) GROUP BY ship_option_group, dayname(ship_day)
"""

WEEKLY_MIX_DRIFT_SQL = f"""
WITH m AS ({DAILY_GROUP_MIX_SQL}),
days AS (SELECT DISTINCT ship_day FROM m WHERE ship_day - 7 IN (SELECT ship_day FROM m)),
labels AS (
  SELECT DISTINCT d.ship_day, m.ship_option_group FROM days d JOIN m ON m.ship_day IN (d.ship_day, d.ship_day - 7)
)
SELECT l.ship_day, l.ship_option_group, coalesce(a.p, 0) AS p_now, coalesce(b.p, 0) AS p_prev,
       coalesce(a.p, 0) - coalesce(b.p, 0) AS delta
FROM labels l
LEFT JOIN m a ON a.ship_day = l.ship_day AND a.ship_option_group IS NOT DISTINCT FROM l.ship_option_group
LEFT JOIN m b ON b.ship_day = l.ship_day - 7 AND b.ship_option_group IS NOT DISTINCT FROM l.ship_option_group
"""

TRAILING_MIX_4W_SQL = f"""
WITH m AS ({DAILY_GROUP_MIX_SQL}),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-02', DATE '2026-03-30', INTERVAL 1 DAY) t(d)),
c AS (
  SELECT day, ship_option_group, CAST(sum(sub_total) AS BIGINT) AS sub_total
  FROM days JOIN m ON ship_day IN (day - 7, day - 14, day - 21, day - 28) GROUP BY 1, 2
)
SELECT *, sub_total / nullif(sum(sub_total) OVER (PARTITION BY day), 0) AS p FROM c
"""

ENTITY_MIX_COMPARISON_SQL = f"""
WITH c AS (
  SELECT legal_entity_id, ship_day, label AS ship_option_group,
         CAST(count(DISTINCT package_key) AS BIGINT) AS sub_total
  FROM ({OUTBOUND_MATCHED_ITEMS_SQL})
  WHERE warehouse = 'ZQH1' AND legal_entity_id IS NOT NULL
    AND ship_day IN (DATE '2026-03-09', DATE '2026-03-13', DATE '2026-03-14', DATE '2026-03-15')
  GROUP BY 1, 2, 3
)
SELECT c.*, CASE WHEN sum(sub_total) OVER w = 0 THEN NULL ELSE sub_total / sum(sub_total) OVER w END AS p
FROM c WINDOW w AS (PARTITION BY legal_entity_id, ship_day)
"""

OPTION_PACKAGE_COUNTS_SQL = f"""
SELECT group_name AS ship_option_group, ordering_ship_option,
       CAST(count(DISTINCT package_key) AS BIGINT) AS sub_total
FROM ({SITE_MATCHED_ITEMS_SQL}) WHERE ship_day = DATE '2026-03-20' - 7
GROUP BY 1, 2
"""

OPTION_MIX_HISTORY_SQL = f"""
SELECT ship_day, group_name AS ship_option_group, ordering_ship_option,
       CAST(count(DISTINCT package_key) AS BIGINT) AS sub_total
FROM ({SITE_MATCHED_ITEMS_SQL})
GROUP BY 1, 2, 3
"""

PACKAGE_SIZE_PROFILE_SQL = f"""
WITH c AS (
  SELECT ship_day, label AS ship_option_group,
         CAST(count(DISTINCT package_key) AS BIGINT) AS n_packages,
         CAST(count(*) AS BIGINT) AS n_items, CAST(sum(quantity) AS BIGINT) AS units
  FROM ({SITE_MATCHED_ITEMS_SQL}) WHERE package_key IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.*, n_items / n_packages AS items_per_package, units / n_packages AS units_per_package FROM c
"""

UNITS_PER_PACKAGE_FACTOR_SQL = """
SELECT rtrim(warehouse_id) AS warehouse, count(DISTINCT fulfillment_shipment_id || package_id) AS n_packages,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity) / count(DISTINCT fulfillment_shipment_id || package_id) AS factor
FROM shipment_items WHERE fulfillment_shipment_id || package_id IS NOT NULL GROUP BY 1
"""

GROUP_LABEL_MAP_SQL = f"""
SELECT ship_option, region, legal_entity_id, group_name, {LABEL_CASE_SQL} AS ship_option_group
FROM (SELECT DISTINCT ship_option, region, legal_entity_id, group_name FROM option_groups
      WHERE group_type_name = 'SHIP_OPTION_GROUP_OB')
"""

FREQUENT_SHIP_OPTIONS_SQL = """
SELECT ordering_ship_option, CAST(count(*) AS BIGINT) AS approx_rows
FROM shipment_items GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM shipment_items)
"""
