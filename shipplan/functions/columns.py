"""Column expressions of the planning rules.

Each helper returns a ``Column`` made of built-in functions, so it stays inside
whole-stage code generation and can be pushed or folded by Catalyst.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outbound group name -> delivery-speed label written to the demand file.
# Any other group name, and a missing one, gets no label (NULL).
SPEED_LABELS = {
    "PREMIUM-SAME": "SAME",
    "PREMIUM-NEXT": "PREMIUM",
    "STANDARD": "STANDARD",
    "ECONOMY": "ECONOMY",
    "PREMIUM-TWO": "PREMIUM-TWO",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_label(group_name: Column | str = "group_name") -> Column:
    """Relabel an outbound group name; names outside SPEED_LABELS become NULL."""
    g = _col(group_name)
    expr = None
    for name, label in SPEED_LABELS.items():
        cond = g == F.lit(name)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def package_key(
    shipment: Column | str = "fulfillment_shipment_id",
    package: Column | str = "package_id",
) -> Column:
    """Shipment id immediately followed by package id, NULL if either is NULL.

    There is no separator, so ('1', '23') and ('12', '3') give the same key; the
    package counts are defined on this key, collisions included.
    """
    return F.concat(_col(shipment), _col(package))


def trimmed_warehouse(c: Column | str = "warehouse_id") -> Column:
    """Warehouse code without trailing blanks (some loads pad the code)."""
    return F.rtrim(_col(c))


def warehouse_is(warehouse: str, c: Column | str = "warehouse_id") -> Column:
    """Warehouse code equals ``warehouse`` once trailing blanks are dropped.

    The prefix test is implied by the equality; it is there because a parquet
    scan can push ``startsWith`` down to row groups while it cannot push rtrim.
    """
    code = warehouse.rstrip(" ")
    return _col(c).startswith(code) & (trimmed_warehouse(c) == F.lit(code))


def sample_date(target: Column | str, as_of: date | Column) -> Column:
    """Same weekday as ``target`` in the Monday-to-Sunday week before ``as_of``'s week.

    It lies 1 to 13 days before ``as_of``; it is not ``target - 7``.
    """
    t = _col(target)
    if isinstance(as_of, date):
        prev_monday = as_of - timedelta(days=as_of.weekday() + 7)
        return F.date_add(F.lit(prev_monday), F.weekday(t))
    return F.date_add(F.trunc(as_of, "week"), F.weekday(t) - F.lit(7))


def half_even(x: Column) -> Column:
    """Round a double half to even and make it a whole number (NULL stays NULL)."""
    return F.bround(x, 0).cast("long")


def cutoff_time(ts: Column | str = "cpt_datetime") -> Column:
    """Hour and minute of a cut-off as 'HH:mm'; seconds are dropped."""
    return F.date_format(_col(ts), "HH:mm")


def date_part_text(d: Column | str, part: str) -> Column:
    """Zero-padded day ('dd'), month ('MM') or year ('yyyy') of a date, as text."""
    patterns = {"d": "dd", "m": "MM", "y": "yyyy"}
    return F.date_format(_col(d), patterns[part.lower()])


def day_column_name(d: date, prefix: str = "date_") -> str:
    """Report column of a day, such as ``date_2026_03_20``."""
    return prefix + d.isoformat().replace("-", "_")
