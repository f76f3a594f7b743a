"""Declared schemas of the input tables and of the files the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

DEMAND_FORECAST = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("org", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("fc", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)

SHIPMENT_ITEMS = T.StructType(
    [
        T.StructField("fulfillment_shipment_id", T.StringType()),
        T.StructField("package_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("ship_day", T.DateType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("legal_entity_id", T.IntegerType()),
        T.StructField("pkg_ship_method", T.StringType()),
        T.StructField("ordering_ship_option", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

METHOD_GROUPS = T.StructType(
    [
        T.StructField("ship_method", T.StringType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("legal_entity_id", T.IntegerType()),
    ]
)

OPTION_GROUPS = T.StructType(
    [
        T.StructField("ship_option", T.StringType()),
        T.StructField("region", T.IntegerType()),
        T.StructField("legal_entity_id", T.IntegerType()),
        T.StructField("group_type_name", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]
)

PLAN_OUTPUT = T.StructType(
    [
        T.StructField("simulation_title", T.StringType()),
        T.StructField("scenario_id", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("sort_code", T.StringType()),
        T.StructField("cpt_datetime", T.TimestampNTZType()),
        T.StructField("nb_packages", T.LongType()),
    ]
)

TABLES = {
    "demand_forecast": DEMAND_FORECAST,
    "shipment_items": SHIPMENT_ITEMS,
    "method_groups": METHOD_GROUPS,
    "option_groups": OPTION_GROUPS,
    "plan_output": PLAN_OUTPUT,
}

# The demand file: day, month and year stay text so that leading zeros survive.
DEMAND_FILE = T.StructType(
    [
        T.StructField("warehouse", T.StringType()),
        T.StructField("sog", T.StringType()),
        T.StructField("order_or_slam_day", T.StringType()),
        T.StructField("order_or_slam_month", T.StringType()),
        T.StructField("order_or_slam_year", T.StringType()),
        T.StructField("nb_packages", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)

DEMAND_FILE_COLUMNS = [f.name for f in DEMAND_FILE.fields]


def report_schema(day_columns: list[str], *, row_number: bool = False) -> T.StructType:
    """Schema of the carrier report; it depends on the report days only, never on data."""
    fields = [
        T.StructField("carrier", T.StringType()),
        T.StructField("sort_code", T.StringType()),
        T.StructField("cpt_time", T.StringType()),
    ] + [T.StructField(c, T.LongType()) for c in day_columns]
    if row_number:
        fields = [T.StructField("row_number", T.IntegerType())] + fields
    return T.StructType(fields)
