"""Delivery-speed mix measured on shipped-item history.

The mix of a day is the share of each speed label among the distinct packages
the warehouse shipped that day. Items are matched to their outbound option
group by (option, region, legal entity); items without a match drop out.

Scale: the history scan is filtered on warehouse, entity and day before the
join, so those predicates reach the parquet reader. The option mapping is a
dimension table; Catalyst broadcasts it when its file statistics are under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join (with
adaptive skew splitting) when not. Distinct counts first shuffle on
(group, package key), so a label holding most packages does not land in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipplan.functions import package_key, speed_label, trimmed_warehouse, warehouse_is
from shipplan.settings import OUTBOUND_GROUP_TYPE

MAPPING_KEYS = ["ordering_ship_option", "region_id", "legal_entity_id"]


def outbound_mapping(options: DataFrame, group_types: Sequence[str] = (OUTBOUND_GROUP_TYPE,)) -> DataFrame:
    """Option mapping rows of the given group types, keyed like shipment_items.

    Repeated mapping rows are collapsed so that the join cannot multiply items.
    """
    return (
        options.where(F.col("group_type_name").isin(list(group_types)))
        .select(
            F.col("ship_option").alias("ordering_ship_option"),
            F.col("region").alias("region_id"),
            F.col("legal_entity_id"),
            F.col("group_name"),
        )
        .distinct()
    )


def filter_items(
    items: DataFrame,
    *,
    warehouse: str | None = None,
    legal_entity: int | None = None,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Shipped items of one warehouse (trailing blanks ignored), entity and set of days."""
    cond: Column | None = None

    def add(c: Column) -> None:
        nonlocal cond
        cond = c if cond is None else cond & c

    if warehouse is not None:
        add(warehouse_is(warehouse))
    if legal_entity is not None:
        add(F.col("legal_entity_id") == F.lit(legal_entity))
    if days is not None:
        add(F.col("ship_day").isin([F.lit(d) for d in days]))
    return items if cond is None else items.where(cond)


def matched_items(
    items: DataFrame,
    options: DataFrame,
    *,
    warehouse: str | None = None,
    legal_entity: int | None = None,
    days: Iterable[date] | None = None,
    group_types: Sequence[str] = (OUTBOUND_GROUP_TYPE,),
) -> DataFrame:
    """Items with their outbound ``group_name``; unmatched items drop out.

    Matching is exact on option text (case matters), region and legal entity.
    Adds ``warehouse`` (the code without trailing blanks) and ``package_key``.
    """
    picked = filter_items(items, warehouse=warehouse, legal_entity=legal_entity, days=days)
    return picked.join(outbound_mapping(options, group_types), MAPPING_KEYS, "inner").select(
        "*",
        trimmed_warehouse().alias("warehouse"),
        package_key().alias("package_key"),
    )


def group_counts(
    matched: DataFrame,
    *,
    by: Sequence[str] = ("ship_day",),
    relabel: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Distinct package keys per ``by`` columns and group.

    With ``relabel`` the group is the speed label (unknown names share the NULL
    label), otherwise the raw group name. NULL keys are not counted, so a group
    can have ``sub_total`` 0. A package in two groups counts in each.
    """
    group = speed_label("group_name") if relabel else F.col("group_name")
    return matched.groupBy(*by, group.alias("ship_option_group"), *extra).agg(
        F.count_distinct("package_key").alias("sub_total")
    )


def with_share(
    counts: DataFrame,
    *,
    by: Sequence[str] = ("ship_day",),
    value: str = "sub_total",
    out: str = "p",
) -> DataFrame:
    """Add each row's share of the sum of ``value`` over rows with the same ``by``.

    The share is NULL when that sum is 0 or NULL. The window only sees the
    aggregated rows (a handful per day), never raw items.
    """
    total = F.sum(value).over(Window.partitionBy(*by))
    return counts.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def daily_mix(
    items: DataFrame,
    options: DataFrame,
    *,
    warehouse: str | None,
    legal_entity: int | None,
    days: Iterable[date] | None = None,
    by: Sequence[str] = ("ship_day",),
) -> DataFrame:
    """Speed-label counts and shares per ``by`` (default: ship day) in one history scan."""
    matched = matched_items(items, options, warehouse=warehouse, legal_entity=legal_entity, days=days)
    return with_share(group_counts(matched, by=by), by=by)


def option_counts(matched: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Distinct packages per raw group name and ordering option (no relabelling)."""
    return group_counts(matched, by=by, relabel=False, extra=("ordering_ship_option",))


def label_map(options: DataFrame, group_types: Sequence[str] = (OUTBOUND_GROUP_TYPE,)) -> DataFrame:
    """The option-to-label mapping the mix uses, one row per (option, region, entity)."""
    return (
        options.where(F.col("group_type_name").isin(list(group_types)))
        .select("ship_option", "region", "legal_entity_id", "group_name")
        .distinct()
        .withColumn("ship_option_group", speed_label("group_name"))
    )


def package_sizes(matched: DataFrame, *, by: Sequence[str] = ("ship_day",)) -> DataFrame:
    """Packages, item rows and units per ``by`` and label; NULL package keys excluded."""
    keyed = matched.where(F.col("package_key").isNotNull())
    agg = keyed.groupBy(*by, speed_label("group_name").alias("ship_option_group")).agg(
        F.count_distinct("package_key").alias("n_packages"),
        F.count(F.lit(1)).alias("n_items"),
        F.sum("quantity").cast("long").alias("units"),
    )
    return agg.select(
        "*",
        (F.col("n_items") / F.col("n_packages")).alias("items_per_package"),
        (F.col("units") / F.col("n_packages")).alias("units_per_package"),
    )


def smoothed_weekday_mix(mix: DataFrame, *, alpha: float = 0.3, by: Sequence[str] = ()) -> DataFrame:
    """Exponentially smoothed share per weekday and label, walking each weekday's days in order.

    For the n days of a weekday that have mix rows, s starts at the first day's
    share and then s = alpha * x + (1 - alpha) * s, where x is the label's share
    that day or 0 when the day has rows without the label. The recursion has a
    closed form: day i of n weighs (1 - alpha)^(n - 1) for i = 1 and
    alpha * (1 - alpha)^(n - i) after it, so the final s is a weighted sum over
    the days where the label is present and needs no sequential pass.
    ``by`` adds grouping columns (such as the warehouse) in front of the weekday.
    """
    days = numbered_weekdays(mix, by=by)
    return days.groupBy(*by, "weekday", "ship_option_group").agg(
        F.sum(smoothing_weight(alpha) * F.coalesce(F.col("p"), F.lit(0.0))).alias("smoothed_p"),
        F.max("n").cast("long").alias("n_days"),
    )


def numbered_weekdays(mix: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """The rows of a daily mix with ``weekday``, ``i``, the day's place among its weekday's days, and ``n``, how many there are."""
    weekday = Window.partitionBy(*by, "weekday")
    return (
        mix.withColumn("weekday", F.date_format("ship_day", "EEEE"))
        .withColumn("i", F.dense_rank().over(weekday.orderBy("ship_day")))
        .withColumn("n", F.max("i").over(weekday))
    )


def smoothing_weight(alpha: float) -> Column:
    """What day ``i`` of ``n`` weighs in an exponentially smoothed share."""
    keep = F.lit(1.0 - alpha)
    return F.when(F.col("i") == 1, F.pow(keep, F.col("n") - 1)).otherwise(F.lit(alpha) * F.pow(keep, F.col("n") - F.col("i")))
