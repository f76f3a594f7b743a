"""Data-quality rules over the planning tables.

Rule counts come from one pass: rows are first grouped on all their columns
(map-side combined, so repeats cost one row per partition), and every rule is a
conditional sum over those groups. The result has one row per rule, zero counts
included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipplan.functions import package_key
from shipplan.operators.mix import MAPPING_KEYS, outbound_mapping
from shipplan.settings import OUTBOUND_GROUP_TYPE

FORECAST_KEY = ["region", "org", "forecast_date", "target_date", "fc", "flow", "metric_name"]
ITEM_COLUMNS = [
    "fulfillment_shipment_id",
    "package_id",
    "warehouse_id",
    "ship_day",
    "region_id",
    "legal_entity_id",
    "pkg_ship_method",
    "ordering_ship_option",
    "quantity",
]
TEXT_LIMIT = 64


def rule_table(counts: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Turn a one-row frame with a column per rule into (rule, n_rows) rows."""
    return counts.unpivot([], [F.col(r).cast("long").alias(r) for r in rules], "rule", "n_rows")


def forecast_rule_flags() -> dict[str, Column]:
    """Row-level forecast rules, in the order a quarantined row is labelled."""
    return {
        "null_value": F.col("metric_value").isNull(),
        "negative_value": F.col("metric_value") < 0,
        "target_before_vintage": F.col("target_date") < F.col("forecast_date"),
    }


FORECAST_RULES = ["null_value", "negative_value", "target_before_vintage", "exact_repeat", "conflicting_value"]


def forecast_rule_counts(forecast: DataFrame) -> DataFrame:
    """Rows breaking each forecast rule; repeats and conflicting values are key-level rules."""
    groups = forecast.groupBy(*FORECAST_KEY, "metric_value").agg(F.count(F.lit(1)).alias("n"))
    flags = forecast_rule_flags()
    per_key = groups.groupBy(*FORECAST_KEY).agg(
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in flags.items()],
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("metric_value").alias("values"),
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in flags],
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).alias("exact_repeat"),
        F.count(F.when(F.col("values") >= 2, F.lit(1))).alias("conflicting_value"),
    )
    return rule_table(totals, FORECAST_RULES)


def split_forecast(forecast: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with the first rule they break)."""
    rule: Column | None = None
    for name, cond in forecast_rule_flags().items():
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    tagged = forecast.withColumn("rule", rule)
    return tagged.where(F.col("rule").isNull()).drop("rule"), tagged.where(F.col("rule").isNotNull())


ITEM_RULES = [
    "null_package_key",
    "padded_warehouse",
    "noncanonical_option",
    "unmapped_option",
    "late_row",
    "repeat_row",
    "long_value",
]


def _item_text_columns() -> list[str]:
    return ["fulfillment_shipment_id", "package_id", "warehouse_id", "pkg_ship_method", "ordering_ship_option"]


def item_rule_counts(items: DataFrame, options: DataFrame) -> DataFrame:
    """Rows breaking each shipped-item rule; a row may break several.

    The option mapping keys are made distinct and joined once (left), which
    flags unmapped rows; a NULL in any key counts as unmapped.
    """
    keys = outbound_mapping(options, (OUTBOUND_GROUP_TYPE,)).select(*MAPPING_KEYS).distinct().withColumn(
        "_mapped", F.lit(True)
    )
    flagged = items.join(keys, MAPPING_KEYS, "left").withColumn(
        "_late", F.col("loaded_at") >= F.date_add("ship_day", 2).cast("timestamp_ntz")
    )
    groups = flagged.groupBy(*ITEM_COLUMNS, "_mapped").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_late").cast("long")).alias("late")
    )
    long_value = None
    for c in _item_text_columns():
        cond = F.length(c) > TEXT_LIMIT
        long_value = cond if long_value is None else long_value | cond
    conds = {
        "null_package_key": F.col("fulfillment_shipment_id").isNull() | F.col("package_id").isNull(),
        "padded_warehouse": F.col("warehouse_id").endswith(" "),
        "noncanonical_option": F.col("ordering_ship_option").isNotNull()
        & (F.col("ordering_ship_option") != F.lower("ordering_ship_option")),
        "unmapped_option": F.col("_mapped").isNull(),
        "long_value": F.coalesce(long_value, F.lit(False)),
    }
    totals = groups.agg(
        *[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(name) for name, c in conds.items()],
        F.coalesce(F.sum("late"), F.lit(0)).alias("late_row"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeat_row"),
    )
    return rule_table(totals, ITEM_RULES)


def split_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that can be counted as packages, rows with a NULL package key tagged with the rule)."""
    bad = package_key().isNull()
    return items.where(~bad), items.where(bad).withColumn("rule", F.lit("null_package_key"))


PLAN_RULES = [
    "null_sort_code",
    "null_packages",
    "negative_packages",
    "cutoff_with_seconds",
    "long_scenario",
    "exact_repeat",
]

PLAN_COLUMNS = ["simulation_title", "scenario_id", "carrier", "sort_code", "cpt_datetime", "nb_packages"]


def plan_rule_counts(plan: DataFrame) -> DataFrame:
    """Plan output rows breaking each rule."""
    groups = plan.groupBy(*PLAN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    conds = {
        "null_sort_code": F.col("sort_code").isNull(),
        "null_packages": F.col("nb_packages").isNull(),
        "negative_packages": F.col("nb_packages") < 0,
        "cutoff_with_seconds": F.date_trunc("minute", "cpt_datetime") != F.col("cpt_datetime"),
        "long_scenario": F.length("scenario_id") > TEXT_LIMIT,
    }
    totals = groups.agg(
        *[F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(name) for name, c in conds.items()],
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeat"),
    )
    return rule_table(totals, PLAN_RULES)


#: Rows whose package keys one task compares.
KEYS_IN_TASK = 500_000


def key_collisions(items: DataFrame) -> DataFrame:
    """Package keys that two or more different (shipment, package) pairs produce.

    Pairs with the same key differ in where the shipment id ends. Keys are dealt out by the number
    of rows, so that a task's share doesn't grow with the table.
    """
    keys = items.where(F.col("fulfillment_shipment_id").isNotNull() & F.col("package_id").isNotNull()).select(
        package_key().alias("package_key"), F.length("fulfillment_shipment_id").alias("shipment_ends")
    )
    return (
        keys.repartition(items.count() // KEYS_IN_TASK + 1, "package_key")
        .distinct()
        .groupBy("package_key")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
        .where(F.col("n_pairs") >= 2)
    )


def method_fanout(methods: DataFrame, items: DataFrame) -> DataFrame:
    """Repeated method-mapping keys with the number of items a join would multiply.

    Items are counted per method key after a map-side combine, then joined to the
    (few) repeated keys.
    """
    dup = (
        methods.groupBy("ship_method", "region", "legal_entity_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )
    counts = items.groupBy(
        F.col("pkg_ship_method").alias("ship_method"), F.col("region_id").alias("region"), "legal_entity_id"
    ).agg(F.count(F.lit(1)).alias("n_items"))
    out = dup.join(counts, ["ship_method", "region", "legal_entity_id"], "left")
    return out.select(
        "ship_method", "region", "legal_entity_id", "n_rows", F.coalesce("n_items", F.lit(0)).alias("n_items")
    )


def mapping_conflicts(options: DataFrame) -> DataFrame:
    """Option mapping keys with two or more rows, and how many group names they carry."""
    return (
        options.groupBy("ship_option", "region", "legal_entity_id", "group_type_name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (
                F.count_distinct("group_name")
                + F.max(F.col("group_name").isNull().cast("long"))
            ).alias("n_names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def late_arrivals(items: DataFrame) -> DataFrame:
    """Per ship day: rows, rows landed two or more days late, and the longest delay in days."""
    late = F.col("loaded_at") >= F.date_add("ship_day", 2).cast("timestamp_ntz")
    return items.groupBy("ship_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.max(F.date_diff(F.to_date("loaded_at"), "ship_day")).cast("int").alias("max_delay_days"),
    )


def unmapped_options(items: DataFrame, options: DataFrame) -> DataFrame:
    """Items whose option has no outbound mapping for their region and entity.

    Items are counted per (option, region, entity) first; the anti-join then
    sees one row per key instead of every item.
    """
    counts = items.groupBy(*MAPPING_KEYS).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct(package_key()).alias("n_packages"),
    )
    keys = outbound_mapping(options, (OUTBOUND_GROUP_TYPE,)).select(*MAPPING_KEYS).distinct()
    return counts.join(keys, MAPPING_KEYS, "left_anti")


def _stretches(text: Column, length: Column, offsets: range) -> Column:
    """The three parts, about equal, of a text of ``length`` characters, found up to ``offsets`` away in ``text``."""
    third = F.ceil(length / 3).cast("int")
    size = [F.greatest(F.least(third, length - third * i), F.lit(0)) for i in range(3)]
    return F.array_distinct(F.array(*[
        F.struct(length.alias("length"), F.lit(i).alias("part"), F.substring(text, F.greatest(third * i + 1 + k, F.lit(1)), size[i]).alias("text"))
        for i in range(3) for k in offsets
    ]))


def repaired_options(items: DataFrame, options: DataFrame, *, most: int = 2) -> DataFrame:
    """The closest known option for every one without a mapping, at most ``most`` (up to 2) edits away.

    Known are the entity's outbound options of any region; case and blanks around the texts
    don't count. Among equally close ones the option's own region comes first, then the lowest
    region, then the first option. ``suggested_option``, ``suggested_region``, ``group_name`` and
    ``distance`` are null where nothing is close enough.

    Two edits leave one of three parts of a text as it was, moved by two characters at most. Only
    options that share such a part are compared, so the work doesn't grow with the product of
    unmapped and known options.
    """
    if not 0 <= most <= 2:
        raise ValueError("most must be 0, 1 or 2")
    missing = unmapped_options(items, options).where(" and ".join(f"{key} is not null" for key in MAPPING_KEYS))
    missing = missing.withColumn("spelling", F.lower(F.trim("ordering_ship_option")))
    known = outbound_mapping(options, (OUTBOUND_GROUP_TYPE,)).select(
        F.col("ordering_ship_option").alias("suggested_option"), F.col("region_id").alias("suggested_region"), "legal_entity_id", "group_name",
        F.lower(F.trim("ordering_ship_option")).alias("known_spelling"))
    known = known.withColumn("stretch", F.explode(_stretches(F.col("known_spelling"), F.char_length("known_spelling"), range(1))))
    lengths = F.sequence(F.greatest(F.char_length("spelling") - most, F.lit(0)), F.char_length("spelling") + most)
    asked = missing.select("spelling", "legal_entity_id").distinct().withColumn("length", F.explode(lengths))
    asked = asked.select("spelling", "legal_entity_id", F.explode(_stretches(F.col("spelling"), F.col("length"), range(-most, most + 1))).alias("stretch"))
    distance = F.levenshtein("spelling", "known_spelling", most)
    close = asked.join(known, ["legal_entity_id", "stretch"]).withColumn("distance", distance).where("distance >= 0").drop("stretch").distinct()
    found = F.struct("distance", (F.col("suggested_region") != F.col("region_id")).alias("elsewhere"), "suggested_region", "suggested_option", "group_name")
    return (
        missing.join(close, ["spelling", "legal_entity_id"], "left")
        .groupBy(*MAPPING_KEYS, "n_packages")
        .agg(F.min(F.when(F.col("distance").isNotNull(), found)).alias("found"))
        .select(*MAPPING_KEYS, "found.suggested_option", "found.suggested_region", "found.group_name", "found.distance", "n_packages")
    )
