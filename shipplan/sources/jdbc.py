"""Reading planning tables through a database connection.

The caller supplies the URL and credentials (as JDBC options); nothing here
names a host, user or password. ``read_query`` sends one SQL statement, so
filtering and de-duplication run in the database and only the result crosses
the connection. ``read_ranges`` reads a table in parallel: one connection per
range of a date column, ranges that together cover every row exactly once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_query(spark: SparkSession, url: str, query: str, *, schema: StructType | None = None, **options: str) -> DataFrame:
    """Run ``query`` in the database and return its rows, cast to ``schema`` when given."""
    df = spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def demand_selection_sql(table: str, *, as_of: date, days_ahead: int, metric: str) -> str:
    """The horizon selection as one statement: filter and distinct done by the database."""
    last = as_of + timedelta(days=days_ahead)
    escaped = metric.replace("'", "''")
    return (
        "SELECT DISTINCT region, org, forecast_date, target_date, fc, flow, metric_name, metric_value "
        f"FROM {table} WHERE metric_name = '{escaped}' "
        f"AND target_date BETWEEN DATE '{as_of.isoformat()}' AND DATE '{last.isoformat()}'"
    )


def date_range_predicates(column: str, first: date, last: date, parts: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``parts`` ranges that cover every row once.

    The first range also takes rows before ``first`` and NULLs, the last rows after
    ``last``, so no row falls outside all ranges and none falls in two.
    """
    days = (last - first).days + 1
    parts = max(1, min(parts, days))
    bounds = [first + timedelta(days=(days * i) // parts) for i in range(parts + 1)]
    preds = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        conds = []
        if i > 0:
            conds.append(f"{column} >= DATE '{lo.isoformat()}'")
        if i < parts - 1:
            conds.append(f"{column} < DATE '{hi.isoformat()}'")
        clause = " AND ".join(conds) if conds else "1 = 1"
        if i == 0:
            clause = f"({clause}) OR {column} IS NULL" if conds else clause
        preds.append(clause)
    return preds


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    first: date,
    last: date,
    parts: int,
    properties: dict[str, str],
) -> DataFrame:
    """Read ``table`` with one task per range of ``column`` (see ``date_range_predicates``)."""
    return spark.read.jdbc(url, table, predicates=date_range_predicates(column, first, last, parts),
                           properties=properties)


def load_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write rows read from the database as a table partitioned by ``partition_by``."""
    df.write.partitionBy(partition_by).parquet(path)
