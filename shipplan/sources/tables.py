"""Input tables read with their declared schemas.

A declared schema means no inference pass over the data, and a file whose
column types differ from the declaration fails instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipplan.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a parquet file or folder ``name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the five planning tables from ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
