"""Reading corpus tables and writing intermediate tables to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shipplan.session import run_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` (a file or folder ``name.parquet``) under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later stages read these files instead of computing ``df`` again, also when an
    executor that took part in writing them is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session hand at most ``rows`` rows at a time to Python workers.

    Whole texts are large rows; with Spark's default of 10,000, the copies that the executor and
    its workers hold of each batch add up to several hundred megabytes.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def text_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``; a longer text has its own."""
    for batch in batches:
        total = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())).to_numpy()
        cuts = np.flatnonzero(np.diff(total // size)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(lo, hi - lo)
