"""Tables written in steps: stops, reruns and time zones."""

import time
from datetime import date, datetime

from pyspark.sql import types as T
from shipplan.session import run_dir
from shipplan.sources.files import read_demand_file, write_demand

PLAN = T.StructType([T.StructField("as_of", T.DateType()), T.StructField("n", T.LongType())])


def test_demand_file_keeps_blanks(spark):
    path = run_dir(spark, "test-blanks")
    row = ("WH0 ", " S", "01", "02", "2026", 3, 3)
    schema = "warehouse string, sog string, order_or_slam_day string, order_or_slam_month string, order_or_slam_year string, nb_packages long, units long"
    write_demand(spark.createDataFrame([row], schema), path)
    assert [tuple(r) for r in read_demand_file(spark, path).collect()] == [row]
