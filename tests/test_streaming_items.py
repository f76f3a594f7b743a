"""The streaming counts over landings made up for the tests."""

from datetime import date, datetime, timedelta

from shipplan.schemas import OPTION_GROUPS, SHIPMENT_ITEMS
from shipplan.session import run_dir
from shipplan.streaming.items import read_group_counts, read_package_counts, start_group_counts, start_package_counts, write_by_batch
from shipplan.streaming.packages import read_package_records, start_package_records


def test_a_ship_day_far_ahead_changes_no_other_count(spark):
    base, first = run_dir(spark, "stream-test"), date(2026, 1, 5)

    def item(key, day, landed):
        return (key, "1", "A", day, 1, 407, None, "std", 1, datetime.combine(landed, datetime.min.time()) + timedelta(hours=3))

    landings = [
        [item("1", first, first + timedelta(days=1)), item("2", date(2031, 1, 1), first + timedelta(days=1))],
        [item("3", first + timedelta(days=1), first + timedelta(days=2)), item("1", first, first + timedelta(days=2))],
        [item("4", first + timedelta(days=30), first + timedelta(days=31))],
    ]
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, SHIPMENT_ITEMS).coalesce(1).write.parquet(f"{base}/landing/part={i}")
    options = spark.createDataFrame([("std", 1, 407, "SHIP_OPTION_GROUP_OB", "STANDARD")], OPTION_GROUPS)
    stream = spark.readStream.schema(SHIPMENT_ITEMS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{base}/landing")
    query = start_group_counts(stream, options, legal_entity=407, path=f"{base}/counts", checkpoint=f"{base}/state")
    query.processAllAvailable()
    query.stop()
    got = {r.ship_day: r.sub_total for r in read_group_counts(spark, f"{base}/counts").collect()}
    assert got == {first: 1, first + timedelta(days=1): 1, date(2031, 1, 1): 1, first + timedelta(days=30): 1}


def _stream_of(spark, base, landings):
    for i, rows in enumerate(landings):
        spark.createDataFrame(rows, SHIPMENT_ITEMS).coalesce(1).write.parquet(f"{base}/landing/part={i}")
    return spark.readStream.schema(SHIPMENT_ITEMS).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{base}/landing")


def test_a_package_is_counted_once_however_late_it_comes_again(spark):
    base, day = run_dir(spark, "stream-test"), date(2026, 3, 1)
    options = spark.createDataFrame([("std", 1, 407, "SHIP_OPTION_GROUP_OB", "STANDARD")], OPTION_GROUPS)
    landed = [datetime(2026, 1, 5), datetime(2026, 2, 1), datetime(2026, 2, 20)]
    items = _stream_of(spark, base, [[("1", "1", "A", day, 1, 407, None, "std", 1, t)] for t in landed])
    query = start_group_counts(items, options, legal_entity=407, path=f"{base}/counts", checkpoint=f"{base}/state")
    query.processAllAvailable()
    query.stop()
    assert [r.sub_total for r in read_group_counts(spark, f"{base}/counts").collect()] == [1]


def test_a_row_without_a_package_closes_records_that_span_landings(spark):
    base, day = run_dir(spark, "stream-test"), date(2026, 1, 5)

    def item(package, landed, option="std"):
        return ("1", package, "A", day, 1, 407, None, option, 2, landed)

    items = _stream_of(spark, base, [
        [item("1", datetime(2026, 1, 6))],
        [item("1", datetime(2026, 1, 8, 23), "fast"), item("2", datetime(2026, 1, 10))],
        [item(None, datetime(2026, 1, 12))],
    ])
    query = start_package_records(items, path=f"{base}/records", checkpoint=f"{base}/state")
    query.processAllAvailable()
    query.stop()
    got = [(r.package_id, r.first_loaded, r.last_loaded, r.n_items, r.units, r.ship_options) for r in read_package_records(spark, f"{base}/records").collect()]
    assert got == [("1", datetime(2026, 1, 6), datetime(2026, 1, 8, 23), 2, 4, ["fast", "std"])]


def test_packages_are_brought_together_before_they_are_grouped(spark):
    base, day = run_dir(spark, "stream-test"), date(2026, 1, 5)
    rows = [("1", "1", "A ", day, 1, 407, None, "std", 1, datetime(2026, 1, 6)), ("1", None, "A", day, 1, 407, None, "std", 1, datetime(2026, 1, 6))]
    items = _stream_of(spark, base, [rows, [*rows, ("2", "1", "A", day, 1, 407, None, "std", 1, datetime(2026, 1, 7))]])
    query = start_package_counts(items, path=f"{base}/packages", checkpoint=f"{base}/state")
    query.processAllAvailable()
    query.stop()
    counts = read_package_counts(spark, f"{base}/packages")
    before_exchange = counts._jdf.queryExecution().executedPlan().toString().rpartition("Exchange hashpartitioning")[2]
    assert "Scan parquet" in before_exchange and "Aggregate" not in before_exchange
    assert [tuple(r) for r in counts.collect()] == [("A", day, 2, 5)]


def test_a_later_batch_runs_the_code_compiled_for_earlier_ones(spark):
    path, rows = f"{run_dir(spark, 'stream-test')}/rows", spark.range(10).selectExpr("id", "id * 3 AS n")
    compiled = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    write_by_batch(rows, 0, path)
    before = compiled.getCount()
    write_by_batch(rows, 1, path)
    assert compiled.getCount() == before
    assert sorted((r.batch_id, r.n) for r in spark.read.parquet(path).collect()) == [(b, 3 * i) for b in (0, 1) for i in range(10)]


def test_the_mix_follows_days_that_several_landings_touch(spark):
    base, day, later = run_dir(spark, "stream-test"), date(2026, 1, 5), date(2026, 1, 7)

    def item(package, ship_day, option, landed):
        return ("1", package, "A ", ship_day, 1, 407, None, option, 1, landed)

    items = _stream_of(spark, base, [
        [item("1", day, "std", datetime(2026, 1, 6)), item("1", day, "std", datetime(2026, 1, 6, 1)), item(None, day, "eco", datetime(2026, 1, 6))],
        [item("1", day, "std", datetime(2026, 1, 7)), item("2", day, "eco", datetime(2026, 1, 7)), item("3", later, "std", datetime(2026, 1, 7))],
        [item("4", day, "std", datetime(2026, 1, 8))],
        [item("1", day, "std", datetime(2026, 1, 7, 5)), item("5", day, "std", datetime(2026, 1, 7, 5)), item("6", day, "std", datetime(2026, 1, 7, 5))],
    ])
    options = spark.createDataFrame([(o, 1, 407, "SHIP_OPTION_GROUP_OB", g) for o, g in (("std", "STANDARD"), ("eco", "ECONOMY"))], OPTION_GROUPS)
    query = start_group_counts(
        items, options, legal_entity=407, path=f"{base}/counts", checkpoint=f"{base}/state", mix_path=f"{base}/mix", warehouse="A"
    )
    query.processAllAvailable()
    query.stop()
    got = {(r.ship_day, r.ship_option_group): (r.sub_total, r.p) for r in spark.read.parquet(f"{base}/mix").collect()}
    assert got == {(day, "STANDARD"): (3, 0.75), (day, "ECONOMY"): (1, 0.25), (later, "STANDARD"): (1, 1.0)}
