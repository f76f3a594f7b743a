"""Hand-sized cases for the planning rules, on rows built here (all made up for the tests)."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shipplan.functions import cutoff_time, package_key, sample_date
from shipplan.operators import demand as D
from shipplan.operators import mix as M
from shipplan.operators import quality as Q
from shipplan.operators import report as R
from shipplan.schemas import DEMAND_FORECAST, OPTION_GROUPS, PLAN_OUTPUT, SHIPMENT_ITEMS
from shipplan.settings import SHIPMENTS_METRIC, RunSettings, sample_day
from shipplan.sources import read_demand_file, read_report_file, write_demand, write_report



def JAN(d):
    return date(2024, 1, d)


def forecast_row(target, value, fc="WH0", vintage=None, metric=SHIPMENTS_METRIC):
    return ("R1", "O1", vintage or target - timedelta(days=1), target, fc, "OUTBOUND", metric, value)


def item(sid, pid, option, day=JAN(12), wh="WH0", entity=1, region=1, qty=1):
    return (sid, pid, wh, day, region, entity, "M1", option, qty, datetime.combine(day, datetime.min.time()))


def options_df(spark, mapping):
    rows = [(opt, 1, 1, "SHIP_OPTION_GROUP_OB", name) for opt, name in mapping.items()]
    return spark.createDataFrame(rows, OPTION_GROUPS)


def test_inclusive_horizon_keeps_vintages_and_repeats_collapse(spark):
    rows = [forecast_row(JAN(d), 10.0) for d in range(18, 24)]
    rows += [forecast_row(JAN(20), 10.0), forecast_row(JAN(20), 10.0, vintage=JAN(10))]
    rows += [forecast_row(JAN(20), None), forecast_row(JAN(21), 5.0, metric="Forecasted Units")]
    df = spark.createDataFrame(rows, DEMAND_FORECAST)
    got = D.select_demand(df, as_of=JAN(19), days_ahead=3).collect()
    assert sorted({r.target_date for r in got}) == [JAN(19), JAN(20), JAN(21), JAN(22)]
    jan20 = [r for r in got if r.target_date == JAN(20)]
    assert len(jan20) == 3  # one repeat collapsed; other vintage and NULL value kept


@pytest.mark.parametrize(
    "as_of,target,expected",
    [
        (JAN(19), JAN(22), JAN(8)),
        (JAN(19), JAN(26), JAN(12)),
        (JAN(21), JAN(22), JAN(8)),
        (JAN(22), JAN(28), JAN(21)),
    ],
)
def test_sample_date_is_previous_week_same_weekday(spark, as_of, target, expected):
    assert sample_day(as_of, target) == expected
    df = spark.createDataFrame([(target, as_of)], "t date, a date")
    lit_form = df.select(sample_date("t", as_of)).first()[0]
    col_form = df.select(sample_date("t", F.col("a"))).first()[0]
    assert lit_form == expected == col_form


def test_sample_dates_keep_weekday_and_lie_one_to_thirteen_days_back():
    for a in range(1, 29):
        as_of = JAN(a)
        for k in range(0, 10):
            target = as_of + timedelta(days=k)
            s = sample_day(as_of, target)
            assert s.weekday() == target.weekday()
            assert 1 <= (as_of - s).days <= 13


def _mix(spark, items, mapping, **kw):
    items_df = spark.createDataFrame(items, SHIPMENT_ITEMS)
    return M.daily_mix(items_df, options_df(spark, mapping), warehouse=kw.get("warehouse", "WH0"),
                       legal_entity=1, days=kw.get("days"))


def test_key_collision_null_keys_and_unmapped_groups(spark):
    mapping = {"a": "FREIGHT", "b": "BULK", "c": "STANDARD"}
    items = [
        item("1", "23", "a"), item("12", "3", "a"),  # one key "123"
        item("9", None, "a"),  # NULL key, not counted
        item("5", "1", "b"),  # other unmapped name, same NULL label
        item("6", "1", "zz"),  # no mapping row: drops out
        item("7", "1", "c"), item("7", "1", "c"),  # repeated item, one package
    ]
    got = {r.ship_option_group: (r.sub_total, r.p) for r in _mix(spark, items, mapping).collect()}
    assert got[None][0] == 2
    assert got["STANDARD"] == (1, pytest.approx(1 / 3))
    assert set(got) == {None, "STANDARD"}


def test_package_in_two_groups_counts_in_each(spark):
    mapping = {"s": "STANDARD", "e": "ECONOMY"}
    got = {r.ship_option_group: (r.sub_total, r.p) for r in _mix(spark, [item("1", "1", "s"), item("1", "1", "e")],
                                                                    mapping).collect()}
    assert got == {"STANDARD": (1, 0.5), "ECONOMY": (1, 0.5)}


def test_padded_warehouse_matches(spark):
    got = _mix(spark, [item("1", "1", "s", wh="WH0  ")], {"s": "STANDARD"}, warehouse="WH0 ").collect()
    assert [(r.ship_option_group, r.sub_total) for r in got] == [("STANDARD", 1)]


def _allocate(spark, values, counts, units=1.0, as_of=JAN(19)):
    demand = spark.createDataFrame([forecast_row(JAN(19), v) for v in values], DEMAND_FORECAST)
    demand = D.with_sample_date(demand, as_of=as_of)
    mix_rows = [(JAN(12), label, n) for label, n in counts.items()]
    mix = M.with_share(spark.createDataFrame(mix_rows, "ship_day date, ship_option_group string, sub_total long"))
    return D.allocate(demand, mix, units_per_package=units)


def test_half_even_rounding_and_operation_order(spark):
    got = sorted((r.nb_packages, r.units) for r in _allocate(spark, [5.0, 7.0], {"A": 1, "B": 1}).collect())
    assert got == [(2, 2), (2, 2), (4, 4), (4, 4)]
    got = sorted(r.nb_packages for r in _allocate(spark, [45.0], {"A": 7, "B": 3}).collect())
    assert got == [14, 31]


def test_units_round_half_even_from_rounded_packages(spark):
    got = sorted(r.units for r in _allocate(spark, [10.0, 6.0], {"A": 1, "B": 1}, units=1.5).collect())
    assert got == [4, 4, 8, 8]


def test_null_value_zero_total_and_missing_history(spark):
    got = _allocate(spark, [None], {"A": 1}).collect()
    assert [(r.nb_packages, r.units) for r in got] == [(None, None)]
    got = _allocate(spark, [10.0], {"A": 0}).collect()
    assert [(r.nb_packages, r.units) for r in got] == [(None, None)]
    assert _allocate(spark, [10.0], {"A": 1}, as_of=JAN(26)).count() == 0


def test_demand_file_round_trip_keeps_zero_padding(spark, tmp_path):
    alloc = spark.createDataFrame(
        [("WH0", "STANDARD", JAN(5), 31, 31), ("WH1", None, JAN(5), None, None)],
        "warehouse string, sog string, target_date date, nb_packages long, units long",
    )
    path = str(tmp_path / "demand")
    write_demand(D.format_demand(alloc), path, single_file=True)
    text = "".join(p.read_text() for p in sorted((tmp_path / "demand").glob("part-*")))
    assert text.splitlines()[0].split("\t") == [
        "warehouse", "sog", "order_or_slam_day", "order_or_slam_month", "order_or_slam_year", "nb_packages", "units",
    ]
    assert "WH0\tSTANDARD\t05\t01\t2024\t31\t31" in text.splitlines()
    assert "WH1\t\t05\t01\t2024\t\t" in text.splitlines()
    back = sorted(read_demand_file(spark, path).collect(), key=lambda r: r.warehouse)
    assert (back[0].order_or_slam_day, back[0].order_or_slam_month, back[0].order_or_slam_year) == ("05", "01", "2024")
    assert back[1].sog is None and back[1].nb_packages is None


def test_files_that_exist_are_kept(spark, tmp_path):
    path = f"{tmp_path}/demand"
    row = spark.range(1)
    write_demand(row, path)
    with pytest.raises(AnalysisException):
        write_demand(row.where("false"), path)
    assert spark.read.csv(path, header=True).count() == 1


def test_empty_demand_writes_header_only(spark, tmp_path):
    empty = spark.createDataFrame([], "warehouse string, sog string, target_date date, nb_packages long, units long")
    path = str(tmp_path / "empty")
    write_demand(D.format_demand(empty), path)
    lines = [ln for p in (tmp_path / "empty").glob("part-*") for ln in p.read_text().splitlines()]
    assert lines == ["warehouse\tsog\torder_or_slam_day\torder_or_slam_month\torder_or_slam_year\tnb_packages\tunits"]
    assert read_demand_file(spark, path).count() == 0


def _plan(spark, rows):
    return spark.createDataFrame(
        [("run", "scenario", c, s, ts, n) for c, s, ts, n in rows], PLAN_OUTPUT
    )


def test_report_window_null_cells_and_cutoff_label(spark):
    def at(d, h, m, s=0):
        return datetime(2024, 1, d, h, m, s)

    plan = _plan(spark, [
        ("click", "SC1", at(19, 8, 30), 12), ("click", "SC1", at(19, 8, 30, 59), 3),
        ("click", "SC1", at(21, 8, 30), 7), ("late", None, at(22, 9, 0), 5),
        ("zero", "SC9", at(20, 7, 0), None),
    ])
    rows = R.carrier_report(plan, title="run", scenario="scenario", days=[JAN(19), JAN(20), JAN(21)]).collect()
    got = {(r.carrier, r.sort_code, r.cpt_time): tuple(r[3:]) for r in rows}
    assert got == {
        ("click", "SC1", "08:30"): (15, None, 7),
        ("late", None, "09:00"): (None, None, None),
        ("zero", "SC9", "07:00"): (None, None, None),
    }


def test_legacy_report_layout(spark, tmp_path):
    plan = _plan(spark, [("click", "SC1", datetime(2024, 1, 19, 8, 30), 12), ("click", "SC1",
                                                                               datetime(2024, 1, 21, 8, 30), 7)])
    days = [JAN(19), JAN(20), JAN(21)]
    report = R.carrier_report(plan, title="run", scenario="scenario", days=days)
    path = str(tmp_path / "report")
    write_report(report, path, legacy=True, single_file=True)
    lines = "".join(p.read_text() for p in (tmp_path / "report").glob("part-*")).splitlines()
    assert lines == [",carrier,sort_code,cpt_time,date_2024_01_19,date_2024_01_20,date_2024_01_21",
                     "0,click,SC1, 08:30,12,,7"]
    back = read_report_file(spark, path, ["date_2024_01_19", "date_2024_01_20", "date_2024_01_21"], legacy=True)
    assert back.first().cpt_time == " 08:30"


def test_row_numbers_cover_zero_to_n_minus_one(spark):
    from shipplan.sources.files import with_row_number

    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    nums = sorted(r.row_number for r in with_row_number(df, spark).collect())
    assert nums == list(range(1000))


def test_cutoff_time_drops_seconds(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 8, 30, 59),)], "t timestamp_ntz")
    assert df.select(cutoff_time("t")).first()[0] == "08:30"


def test_package_key_has_no_separator(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("9", None)], "a string, b string")
    assert [r[0] for r in df.select(package_key("a", "b")).collect()] == ["123", "123", None]


def test_run_settings_sample_days():
    run = RunSettings(as_of=date(2026, 3, 20), days_ahead=3)
    assert run.sample_days == [date(2026, 3, 9), date(2026, 3, 13), date(2026, 3, 14), date(2026, 3, 15)]
    assert run.report_days == [date(2026, 3, 20), date(2026, 3, 21), date(2026, 3, 22)]


def test_package_keys_are_dealt_out_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(Q, "KEYS_IN_TASK", 5)
    pairs = [("1", "23"), ("12", "3"), ("12", "3"), ("123", ""), ("4", None), (None, "5")] + [(str(i), "-1") for i in range(100)]
    got = Q.key_collisions(spark.createDataFrame(pairs, "fulfillment_shipment_id string, package_id string"))
    assert [tuple(r) for r in got.collect()] == [("123", 3)]
    assert got.rdd.getNumPartitions() == 22
