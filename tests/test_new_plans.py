"""Rules of the planning cycle, reservations, option repair and package records, over rows made up for the tests."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import functions as F

from shipplan.operators.quality import repaired_options
from shipplan.plans.capacity import apportion, error_bounds, plan_error_causes
from shipplan.plans.cycle import PlanningCycle
from shipplan.schemas import OPTION_GROUPS, SHIPMENT_ITEMS
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN
from shipplan.sources import read_table
from shipplan.streaming.packages import package_records


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_cycle_in_one_go_day_by_day_and_after_a_stop(spark, data_dir):
    root, days = f"{data_dir}/sf0.001", [STANDARD_RUN.backfill_start + timedelta(days=i) for i in range(4)]
    at_once = PlanningCycle(spark, root, run_dir(spark, "cycle"))
    at_once.run(days[-1])
    by_day = PlanningCycle(spark, root, run_dir(spark, "cycle"))
    by_day.run(days[0])
    # Stopped once after taking items in, and once before its plans were published.
    by_day.take_in(days[1])
    by_day.stage(days[1])
    for day in days[1:]:
        by_day.run(day)
        by_day.run(day)
    plans = rows_of(at_once.demand.read())
    assert plans and plans == rows_of(by_day.demand.read())
    landed = read_table(spark, root, "shipment_items").where(F.to_date("loaded_at") <= F.lit(days[-1]))
    assert by_day.history.read().count() == landed.count()


def test_parts_add_up_and_follow_the_largest_remainders(spark):
    r = random.Random(1)
    groups = {k: (r.choice([0, 1, 7, 10**6 + 3]), [(label, r.randint(0, 50)) for label in ["A", "B", "b", None][: r.randint(1, 4)]] + [("é", 1)]) for k in range(60)}
    rows = [(k, total, label, w) for k, (total, parts) in groups.items() for label, w in parts]
    got = apportion(spark.createDataFrame(rows, "k int, total long, label string, w long"), "total", "w", ["k"], "label").collect()
    for k, (total, parts) in groups.items():
        exact = {label: Fraction(total * w, sum(w for _, w in parts)) for label, w in parts}
        want = {label: int(x) for label, x in exact.items()}
        order = sorted(exact, key=lambda label: (want[label] - exact[label], label is None, label or ""))
        for label in order[: total - sum(want.values())]:
            want[label] += 1
        assert {x.label: x.nb_packages for x in got if x.k == k} == want and sum(want.values()) == total


def test_bounds_need_nine_days(spark):
    first = date(2026, 1, 5)
    values = [(w, first + timedelta(days=i), first + timedelta(days=i - 1), v) for w, n in (("A", 9), ("B", 8), ("C", 19)) for i, v in [(i, 10.0) for i in range(n)]]
    values = spark.createDataFrame([*values, ("B", first + timedelta(days=50), first + timedelta(days=49), 0.0)], "warehouse string, target_date date, forecast_date date, value double")
    shipped = values.select("warehouse", "target_date", (F.date_diff("target_date", F.lit(first)) + 1).alias("shipped"))
    assert {(r.warehouse, r.lead, r.ratio) for r in error_bounds(values, shipped).collect()} == {("A", 1, 0.9), ("C", 1, 1.8)}


def test_causes_add_up_to_the_error(spark, data_dir):
    rows = plan_error_causes(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    for r in rows:
        assert abs(r.volume_error + r.package_error + r.site_error + r.change_error - (r.planned - r.actual)) < 1e-6


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repaired_options_equal_plain_search(spark):
    r = random.Random(4)
    known = [("".join(r.choices("abé", k=r.randint(0, 8))), r.randint(1, 3), r.choice([407, 1]), "SHIP_OPTION_GROUP_OB", r.choice(["STANDARD", None])) for _ in range(60)]
    known = list({row[:3]: row for row in known}.values())
    texts = ["".join(r.choices("abéB ", k=r.randint(0, 9))) for _ in range(250)]
    item = ("1", "1", "ZQH1", date(2026, 1, 5), 2, 407, None, None, 1, datetime(2026, 1, 6))
    items = spark.createDataFrame([(*item[:7], text, *item[8:]) for text in [*texts, None]], SHIPMENT_ITEMS)
    options = spark.createDataFrame(known, "ship_option string, region int, legal_entity_id int, group_type_name string, group_name string").select(*OPTION_GROUPS.names)
    got = {x.ordering_ship_option: x for x in repaired_options(items, options).collect()}
    assert set(got) == {t for t in texts if (t, 2, 407) not in {k[:3] for k in known}}
    for text, row in got.items():
        near = [(edits(text.lower().strip(" "), k[0].lower().strip(" ")), k[1] != 2, k[1], k[0], k[4]) for k in known if k[2] == 407]
        best = min((n for n in near if n[0] <= 2), key=lambda n: n[:4], default=(None,) * 5)
        assert (row.distance, row.suggested_region, row.suggested_option, row.group_name) == (best[0], *best[2:]), text
        assert row.n_packages == 1


def test_package_records_split_at_the_quiet_time(spark):
    day, start = date(2026, 3, 27), datetime(2026, 3, 27, 1, 30)
    hours = {"1": [0, 71.99, 143.98], "2": [0, 72], "3": [0, 0, 200], None: [0]}
    rows = [("9", package, "A ", day, 1, 407, None, option, 2, start + timedelta(hours=h)) for package, landed in hours.items() for h, option in zip(landed, ["b", None, "B"])]
    got = package_records(spark.createDataFrame(rows, SHIPMENT_ITEMS)).collect()
    assert sorted((r.package_id, (r.first_loaded - start) / timedelta(hours=1), r.n_items, r.units, r.ship_options) for r in got) == [
        ("1", 0, 3, 6, ["B", "b"]), ("2", 0, 1, 2, ["b"]), ("2", 72, 1, 2, []), ("3", 0, 2, 4, ["b"]), ("3", 200, 1, 2, ["B"])]
