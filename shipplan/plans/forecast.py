"""Forecast jobs: vintages, revisions, accuracy and the in-house models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipplan.operators import forecast as FC
from shipplan.operators import mix as M
from shipplan.operators import models
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_table


def _forecast(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "demand_forecast")


def forecast_latest_vintage(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """The most recent published value of every forecast series."""
    return FC.latest_vintage(_forecast(spark, root))


def forecast_revisions(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Change of each forecast value from one vintage to the next."""
    return FC.revisions(_forecast(spark, root))


def _accuracy(spark: SparkSession, root: str, run: RunSettings) -> DataFrame:
    return FC.accuracy(
        _forecast(spark, root),
        read_table(spark, root, "shipment_items"),
        metric=run.metric,
        flow=run.outbound_flow,
        first=run.history_start,
        last=run.history_end,
    )


def forecast_accuracy(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Each published shipment forecast beside the shipments made on its target day."""
    return _accuracy(spark, root, run)


def forecast_error_by_lead(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Forecast error and bias per lead time over the history."""
    return FC.error_by_lead(_accuracy(spark, root, run))


def forecast_bias_regression(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Least-squares line from forecast to actual shipments per lead time."""
    return FC.bias_regression(_accuracy(spark, root, run))


def forecast_vintage_spread(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Spread of published vintages per warehouse and target day."""
    return FC.vintage_spread(_forecast(spark, root), metric=run.metric, flow=run.outbound_flow)


def shipment_volume_forecast_model(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """In-house daily shipment forecast per warehouse for the horizon days.

    Trains on all history before as_of that had landed by then and reports, per warehouse and target day, the prediction beside the published
    forecast known on as_of and the shipments made, when history has them.
    """
    items = read_table(spark, root, "shipment_items")
    daily = FC.daily_shipments(items)
    targets = run.horizon
    known = FC.daily_shipments(items.where(F.to_date("loaded_at") <= F.lit(run.as_of)))
    pred = models.seasonal_volume(known, as_of=run.as_of, targets=targets)
    published = models.published_forecast(
        _forecast(spark, root), metric=run.metric, flow=run.outbound_flow, as_of=run.as_of, targets=targets
    )
    actual = daily.where(F.col("ship_day").isin([F.lit(d) for d in targets])).select(
        "warehouse", F.col("ship_day").alias("target_date"), "actual"
    )
    return pred.join(published, ["warehouse", "target_date"], "left").join(
        actual, ["warehouse", "target_date"], "left"
    )


def mix_forecast_model(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Predicted speed mix per warehouse and horizon day, applied to the published volume.

    Learned from the daily mixes before as_of, as far as their items had landed by then, and
    from the forecast volume known for each day.
    """
    items = read_table(spark, root, "shipment_items").where(
        (F.col("ship_day") < F.lit(run.as_of)) & (F.to_date("loaded_at") <= F.lit(run.as_of))
    )
    options = read_table(spark, root, "option_groups")
    matched = M.matched_items(items, options, legal_entity=run.legal_entity, group_types=run.group_types)
    by = ("warehouse", "ship_day")
    mix = M.with_share(M.group_counts(matched, by=by), by=by)
    volume = models.published_forecast(
        _forecast(spark, root), metric=run.metric, flow=run.outbound_flow, as_of=run.as_of
    )
    return models.mix_forecast(mix, volume, as_of=run.as_of, targets=run.horizon)


# Reference SQL (DuckDB dialect) for the standard run, over views named after the
# input tables. Tests compare the jobs above with these.

_VINTAGES_SQL = """
SELECT region, org, fc, flow, metric_name, target_date, forecast_date, max(metric_value) AS metric_value
FROM demand_forecast GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

FORECAST_LATEST_VINTAGE_SQL = f"""
WITH v AS ({_VINTAGES_SQL}),
k AS (
  SELECT region, org, fc, flow, metric_name, target_date, max(forecast_date) AS forecast_date,
         CAST(count(*) AS BIGINT) AS n_vintages
  FROM v GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT k.region, k.org, k.fc, k.flow, k.metric_name, k.target_date, k.forecast_date, v.metric_value, k.n_vintages
FROM k JOIN v USING (region, org, fc, flow, metric_name, target_date, forecast_date)
"""

FORECAST_REVISIONS_SQL = f"""
WITH v AS ({_VINTAGES_SQL}),
l AS (
  SELECT v.*,
         lag(forecast_date) OVER w AS prev_forecast_date, lag(metric_value) OVER w AS prev_value
  FROM v WINDOW w AS (PARTITION BY region, org, fc, flow, metric_name, target_date ORDER BY forecast_date)
)
SELECT region, org, fc, flow, metric_name, target_date, forecast_date, prev_forecast_date, metric_value,
       prev_value, metric_value - prev_value AS change
FROM l WHERE prev_forecast_date IS NOT NULL
"""

FORECAST_ACCURACY_SQL = """
WITH f AS (
  SELECT fc, target_date, forecast_date, max(metric_value) AS forecast
  FROM demand_forecast
  WHERE metric_name = 'Forecasted Customer Shipments' AND flow = 'OUTBOUND'
    AND target_date BETWEEN DATE '2026-01-05' AND DATE '2026-03-29'
  GROUP BY 1, 2, 3
),
a AS (
  SELECT rtrim(warehouse_id) AS warehouse, ship_day, count(DISTINCT fulfillment_shipment_id) AS actual
  FROM shipment_items GROUP BY 1, 2
),
j AS (
  SELECT f.*, CAST(f.target_date - f.forecast_date AS INTEGER) AS lead_days,
         CAST(coalesce(a.actual, 0) AS BIGINT) AS actual
  FROM f LEFT JOIN a ON rtrim(f.fc) = a.warehouse AND f.target_date = a.ship_day
)
SELECT fc, target_date, forecast_date, lead_days, forecast, actual,
       CASE WHEN actual > 0 THEN abs(forecast - actual) / actual END AS abs_pct_error
FROM j
"""

FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH a AS ({FORECAST_ACCURACY_SQL})
SELECT lead_days,
       CAST(count(*) FILTER (WHERE forecast IS NOT NULL AND actual > 0) AS BIGINT) AS n,
       avg(abs_pct_error) FILTER (WHERE forecast IS NOT NULL AND actual > 0) AS mape,
       sum(forecast) FILTER (WHERE forecast IS NOT NULL AND actual > 0)
         / sum(actual) FILTER (WHERE forecast IS NOT NULL AND actual > 0) - 1 AS bias
FROM a GROUP BY 1
"""

FORECAST_BIAS_REGRESSION_SQL = f"""
WITH a AS ({FORECAST_ACCURACY_SQL})
SELECT lead_days, CAST(count(*) AS BIGINT) AS n,
       regr_slope(CAST(actual AS DOUBLE), forecast) AS slope,
       regr_intercept(CAST(actual AS DOUBLE), forecast) AS intercept
FROM a WHERE forecast IS NOT NULL GROUP BY 1
"""

FORECAST_VINTAGE_SPREAD_SQL = """
SELECT fc, target_date, CAST(count(DISTINCT forecast_date) AS BIGINT) AS n_vintages,
       min(metric_value) AS min_value, max(metric_value) AS max_value,
       max(metric_value) - min(metric_value) AS spread
FROM demand_forecast
WHERE metric_name = 'Forecasted Customer Shipments' AND flow = 'OUTBOUND'
GROUP BY 1, 2
"""
