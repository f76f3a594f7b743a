"""Approximate aggregates: distinct counts, quantiles and frequent values.

Each keeps a bounded sketch per group that is merged map-side, so the shuffle
carries one small state per group and partition instead of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size K. At 14 the relative standard error is about
# 0.8%, so a 5% error bound is over six standard errors wide; small groups stay
# in the sketch's exact list and set modes, so they cost little and count exactly.
HLL_LG_K = 14

# Accuracy of percentile_approx: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct(df: DataFrame, by: Sequence[str | Column], key: str, out: str) -> DataFrame:
    """HLL sketch estimate of the distinct non-null ``key`` values per group.

    Partial sketches are built map-side and merged after the shuffle; a group
    with no non-null key estimates 0.
    """
    sketch = F.hll_sketch_agg(key, HLL_LG_K)
    return df.groupBy(*by).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias(out))


def quantiles(df: DataFrame, by: Sequence[str], value: str, count_name: str) -> DataFrame:
    """Exact row count and approximate p50, p90 and p99 of ``value`` per group."""
    q = F.percentile_approx(value, list(QUANTILES), QUANTILE_ACCURACY)
    agg = df.groupBy(*by).agg(F.count(value).cast("long").alias(count_name), q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in QUANTILES]
    return agg.select(*by, count_name, *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` (NULL included) holding at least ``min_share`` of all rows.

    Counts are exact: a grouped count is combined map-side, so it shuffles one row
    per value and partition. The total row count is a scalar subquery, evaluated
    once and inlined as a literal.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total)
