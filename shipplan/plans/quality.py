"""Data-quality jobs: rule counts, quarantines and mapping checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipplan.operators import mix as M
from shipplan.operators import quality as Q
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_table


def _write_split(clean: DataFrame, quarantine: DataFrame, path: str) -> None:
    clean.write.parquet(f"{path}/clean")
    quarantine.write.parquet(f"{path}/quarantine")


def forecast_validation(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """Count forecast rows breaking each rule; write failing rows aside with their rule.

    Rows with a NULL or negative value, or a target before their vintage, go to
    ``<path>/quarantine``; all other rows pass unchanged to ``<path>/clean``.
    """
    forecast = read_table(spark, root, "demand_forecast")
    _write_split(*Q.split_forecast(forecast), path or run_dir(spark, "forecast-validation"))
    return Q.forecast_rule_counts(forecast)


def shipment_items_validation(
    spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN, *, path: str | None = None
) -> DataFrame:
    """Count shipped-item rows breaking each rule; quarantine rows without a package key."""
    items = read_table(spark, root, "shipment_items")
    options = read_table(spark, root, "option_groups")
    _write_split(*Q.split_items(items), path or run_dir(spark, "items-validation"))
    return Q.item_rule_counts(items, options)


def plan_output_validation(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Count plan output rows breaking each rule."""
    return Q.plan_rule_counts(read_table(spark, root, "plan_output"))


def package_key_collisions(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Package keys that merge different (shipment, package) pairs."""
    return Q.key_collisions(read_table(spark, root, "shipment_items"))


def method_group_fanout(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Repeated method-mapping keys and the items whose join they would multiply."""
    return Q.method_fanout(read_table(spark, root, "method_groups"), read_table(spark, root, "shipment_items"))


def option_mapping_conflicts(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Option mapping keys that repeat or map to more than one group name."""
    return Q.mapping_conflicts(read_table(spark, root, "option_groups"))


def late_arriving_items(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Per ship day, rows that landed late and the longest delay."""
    return Q.late_arrivals(read_table(spark, root, "shipment_items"))


def unmapped_ship_options(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Items without an outbound group mapping, per option, region and entity."""
    return Q.unmapped_options(read_table(spark, root, "shipment_items"), read_table(spark, root, "option_groups"))


def option_mapping_repair(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """A speed group for each shipped option without a mapping, from the closest spelling of a known one."""
    return Q.repaired_options(read_table(spark, root, "shipment_items"), read_table(spark, root, "option_groups"))


# Reference SQL (DuckDB dialect) over views named after the input tables.

OPTION_MAPPING_REPAIR_SQL = """
WITH known AS (
  SELECT DISTINCT ship_option, region, legal_entity_id, group_name FROM option_groups WHERE group_type_name = 'SHIP_OPTION_GROUP_OB'
),
u AS (
  SELECT ordering_ship_option, region_id, legal_entity_id, count(DISTINCT fulfillment_shipment_id || package_id) AS n_packages
  FROM shipment_items i
  WHERE ordering_ship_option IS NOT NULL AND region_id IS NOT NULL AND legal_entity_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM known k WHERE k.ship_option = ordering_ship_option AND k.region = region_id AND k.legal_entity_id = i.legal_entity_id)
  GROUP BY ALL
),
c AS (
  SELECT u.*, k.ship_option, k.region, k.group_name, levenshtein(lower(trim(ordering_ship_option)), lower(trim(ship_option))) AS distance
  FROM u LEFT JOIN known k ON k.legal_entity_id = u.legal_entity_id
    AND levenshtein(lower(trim(ordering_ship_option)), lower(trim(ship_option))) <= 2
)
SELECT ordering_ship_option, region_id, legal_entity_id, ship_option AS suggested_option, region AS suggested_region,
       group_name, CAST(distance AS INTEGER) AS distance, n_packages
FROM c
QUALIFY row_number() OVER (PARTITION BY ordering_ship_option, region_id, legal_entity_id
                           ORDER BY distance, region <> region_id, region, ship_option) = 1
"""

FORECAST_VALIDATION_SQL = """
WITH t AS (SELECT count(*) AS n FROM demand_forecast),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM demand_forecast)),
c AS (
  SELECT count(*) AS n FROM (
    SELECT region, org, forecast_date, target_date, fc, flow, metric_name
    FROM demand_forecast GROUP BY ALL HAVING count(DISTINCT metric_value) >= 2)
)
SELECT 'null_value' AS rule, CAST(count(*) AS BIGINT) AS n_rows FROM demand_forecast WHERE metric_value IS NULL
UNION ALL SELECT 'negative_value', CAST(count(*) AS BIGINT) FROM demand_forecast WHERE metric_value < 0
UNION ALL SELECT 'target_before_vintage', CAST(count(*) AS BIGINT) FROM demand_forecast
  WHERE target_date < forecast_date
UNION ALL SELECT 'exact_repeat', CAST(t.n - d.n AS BIGINT) FROM t, d
UNION ALL SELECT 'conflicting_value', CAST(c.n AS BIGINT) FROM c
"""

SHIPMENT_ITEMS_VALIDATION_SQL = """
WITH keys AS (
  SELECT DISTINCT ship_option, region, legal_entity_id FROM option_groups
  WHERE group_type_name = 'SHIP_OPTION_GROUP_OB'
),
f AS (
  SELECT i.*, k.ship_option IS NOT NULL AS mapped FROM shipment_items i
  LEFT JOIN keys k ON i.ordering_ship_option = k.ship_option AND i.region_id = k.region
   AND i.legal_entity_id = k.legal_entity_id
),
d AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT fulfillment_shipment_id, package_id, warehouse_id, ship_day, region_id, legal_entity_id,
           pkg_ship_method, ordering_ship_option, quantity FROM shipment_items)
)
SELECT 'null_package_key' AS rule,
       CAST(count(*) FILTER (WHERE fulfillment_shipment_id IS NULL OR package_id IS NULL) AS BIGINT) AS n_rows FROM f
UNION ALL SELECT 'padded_warehouse', CAST(count(*) FILTER (WHERE warehouse_id LIKE '% ') AS BIGINT) FROM f
UNION ALL SELECT 'noncanonical_option',
  CAST(count(*) FILTER (WHERE ordering_ship_option <> lower(ordering_ship_option)) AS BIGINT) FROM f
UNION ALL SELECT 'unmapped_option', CAST(count(*) FILTER (WHERE NOT mapped) AS BIGINT) FROM f
UNION ALL SELECT 'late_row',
  CAST(count(*) FILTER (WHERE loaded_at >= CAST(ship_day + 2 AS TIMESTAMP)) AS BIGINT) FROM f
UNION ALL SELECT 'repeat_row', CAST((SELECT count(*) FROM shipment_items) - (SELECT n FROM d) AS BIGINT)
UNION ALL SELECT 'long_value', CAST(count(*) FILTER (WHERE length(fulfillment_shipment_id) > 64
  OR length(package_id) > 64 OR length(warehouse_id) > 64 OR length(pkg_ship_method) > 64
  OR length(ordering_ship_option) > 64) AS BIGINT) FROM f
"""

PLAN_OUTPUT_VALIDATION_SQL = """
SELECT 'null_sort_code' AS rule, CAST(count(*) FILTER (WHERE sort_code IS NULL) AS BIGINT) AS n_rows FROM plan_output
UNION ALL SELECT 'null_packages', CAST(count(*) FILTER (WHERE nb_packages IS NULL) AS BIGINT) FROM plan_output
UNION ALL SELECT 'negative_packages', CAST(count(*) FILTER (WHERE nb_packages < 0) AS BIGINT) FROM plan_output
UNION ALL SELECT 'cutoff_with_seconds',
  CAST(count(*) FILTER (WHERE date_trunc('minute', cpt_datetime) <> cpt_datetime) AS BIGINT) FROM plan_output
UNION ALL SELECT 'long_scenario', CAST(count(*) FILTER (WHERE length(scenario_id) > 64) AS BIGINT) FROM plan_output
UNION ALL SELECT 'exact_repeat',
  CAST((SELECT count(*) FROM plan_output) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plan_output)) AS BIGINT)
"""

PACKAGE_KEY_COLLISIONS_SQL = """
SELECT fulfillment_shipment_id || package_id AS package_key, CAST(count(*) AS BIGINT) AS n_pairs
FROM (SELECT DISTINCT fulfillment_shipment_id, package_id FROM shipment_items
      WHERE fulfillment_shipment_id IS NOT NULL AND package_id IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""

METHOD_GROUP_FANOUT_SQL = """
WITH dup AS (
  SELECT ship_method, region, legal_entity_id, count(*) AS n_rows FROM method_groups
  GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT d.ship_method, d.region, d.legal_entity_id, CAST(d.n_rows AS BIGINT) AS n_rows,
       CAST(count(i.pkg_ship_method) AS BIGINT) AS n_items
FROM dup d LEFT JOIN shipment_items i
  ON i.pkg_ship_method = d.ship_method AND i.region_id = d.region AND i.legal_entity_id = d.legal_entity_id
GROUP BY 1, 2, 3, 4
"""

OPTION_MAPPING_CONFLICTS_SQL = """
SELECT ship_option, region, legal_entity_id, group_type_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT coalesce(group_name, chr(0))) AS BIGINT) AS n_names
FROM option_groups GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

LATE_ARRIVING_ITEMS_SQL = """
SELECT ship_day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(ship_day + 2 AS TIMESTAMP)) AS BIGINT) AS n_late,
       CAST(max(CAST(loaded_at AS DATE) - ship_day) AS INTEGER) AS max_delay_days
FROM shipment_items GROUP BY 1
"""

UNMAPPED_SHIP_OPTIONS_SQL = """
WITH keys AS (
  SELECT DISTINCT ship_option, region, legal_entity_id FROM option_groups
  WHERE group_type_name = 'SHIP_OPTION_GROUP_OB'
)
SELECT i.ordering_ship_option, i.region_id, i.legal_entity_id, CAST(count(*) AS BIGINT) AS n_items,
       CAST(count(DISTINCT i.fulfillment_shipment_id || i.package_id) AS BIGINT) AS n_packages
FROM shipment_items i
WHERE NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.ship_option = i.ordering_ship_option AND k.region = i.region_id
    AND k.legal_entity_id = i.legal_entity_id)
GROUP BY 1, 2, 3
"""
