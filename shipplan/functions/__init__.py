"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from shipplan.functions.columns import (
    SPEED_LABELS,
    cutoff_time,
    date_part_text,
    day_column_name,
    half_even,
    package_key,
    sample_date,
    speed_label,
    trimmed_warehouse,
    warehouse_is,
)

__all__ = [
    "SPEED_LABELS",
    "cutoff_time",
    "date_part_text",
    "day_column_name",
    "half_even",
    "package_key",
    "sample_date",
    "speed_label",
    "trimmed_warehouse",
    "warehouse_is",
]
