"""Approximate jobs against exact counts, and the models against brute-force versions."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shipplan.functions import package_key
from shipplan.operators import mix as M
from shipplan.operators import models
from shipplan.plans import forecast, mix, report
from shipplan.sources import read_table


def test_approx_group_counts_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = mix.warehouse_daily_mix(spark, root).select("warehouse", "ship_day", "ship_option_group", "sub_total")
    approx = mix.approx_group_package_counts(spark, root)
    j = exact.join(approx, [exact.warehouse == approx.warehouse, exact.ship_day == approx.ship_day,
                            exact.ship_option_group.eqNullSafe(approx.ship_option_group)], "full")
    rows = j.select("sub_total", "approx_sub_total").collect()
    assert rows and all(r.sub_total is not None and r.approx_sub_total is not None for r in rows)
    assert all(abs(r.approx_sub_total - r.sub_total) <= 0.05 * r.sub_total for r in rows)


def test_approx_daily_packages_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = read_table(spark, root, "shipment_items")
    exact = items.groupBy(F.rtrim("warehouse_id").alias("warehouse"), "ship_day").agg(
        F.count_distinct(package_key()).alias("n"))
    j = exact.join(mix.approx_daily_packages(spark, root), ["warehouse", "ship_day"], "full").collect()
    assert all(abs(r.approx_packages - r.n) <= 0.05 * r.n for r in j)


def _rank_ok(values, q, got, n):
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_cutoff_quantiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    plan = read_table(spark, root, "plan_output").where(F.col("nb_packages").isNotNull()).toPandas()
    for r in report.cutoff_packages_quantiles(spark, root).collect():
        vals = plan.loc[plan.carrier == r.carrier, "nb_packages"].tolist()
        assert r.n_rows == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, got, len(vals))


def test_frequent_options_threshold(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = read_table(spark, root, "shipment_items").toPandas()
    counts = items["ordering_ship_option"].value_counts(dropna=False)
    n = len(items)
    got = {r.ordering_ship_option: r.approx_rows for r in mix.frequent_ship_options(spark, root).collect()}
    for opt, c in counts.items():
        key = None if pd.isna(opt) else opt
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got


def test_smoothing_matches_the_recursion(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    daily = mix.daily_group_mix(spark, root).toPandas()
    daily["weekday"] = pd.to_datetime(daily["ship_day"]).dt.day_name()
    expected = {}
    for wd, g in daily.groupby("weekday"):
        days = sorted(g["ship_day"].unique())
        for label in g["ship_option_group"].drop_duplicates():
            s = None
            for d in days:
                hit = g[(g.ship_day == d) & (g.ship_option_group.isna() if label is None else g.ship_option_group == label)]
                x = float(hit["p"].iloc[0]) if len(hit) else 0.0
                s = x if s is None else 0.3 * x + 0.7 * s
            expected[(wd, label)] = (s, len(days))
    got = {(r.weekday, r.ship_option_group): (r.smoothed_p, r.n_days)
           for r in mix.mix_exponential_smoothing(spark, root).collect()}
    assert set(got) == set(expected)
    for k, (s, n) in expected.items():
        assert got[k][0] == pytest.approx(s, rel=1e-9, abs=1e-12) and got[k][1] == n


def test_volume_model_matches_brute_force_and_beats_last_week(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = read_table(spark, root, "shipment_items").toPandas()
    items["warehouse"] = items["warehouse_id"].str.rstrip(" ")
    as_of = date(2026, 3, 20)
    known = items[pd.to_datetime(items.loaded_at).dt.date <= as_of]
    daily = known.groupby(["warehouse", "ship_day"])["fulfillment_shipment_id"].nunique().rename("n").reset_index()
    daily = daily[daily.ship_day < as_of]
    daily["weekday"] = pd.to_datetime(daily.ship_day).dt.weekday
    daily["t"] = [(d - as_of).days for d in daily.ship_day]
    got = forecast.shipment_volume_forecast_model(spark, root).toPandas()
    assert len(got) > 0
    error = last_week_error = 0
    for r in got.itertuples():
        past = daily[daily.warehouse == r.warehouse]
        factor = past.groupby("weekday").n.mean() / past.n.mean()
        slope, start = np.polyfit(past.t, past.n / past.weekday.map(factor), 1)
        expected = (start + slope * (r.target_date - as_of).days) * factor[r.target_date.weekday()]
        assert r.predicted == pytest.approx(max(expected, 0))
        before = past[past.ship_day == r.target_date - timedelta(days=7)].n
        if r.actual == r.actual and len(before):
            error += abs(r.predicted - r.actual)
            last_week_error += abs(before.iloc[0] - r.actual)
    assert 0 < error < last_week_error


def test_mix_model_shares_sum_to_one(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = forecast.mix_forecast_model(spark, root).toPandas()
    assert len(got) > 0
    sums = got.groupby(["warehouse", "target_date"])["p"].sum()
    assert all(abs(s - 1) < 1e-9 for s in sums)
    assert (got["predicted_packages"].dropna() >= 0).all()


def test_mix_model_beats_last_week(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    true = mix.warehouse_daily_mix(spark, root).toPandas().fillna({"ship_option_group": "none"})
    true = true.set_index(["warehouse", "ship_day", "ship_option_group"])["p"].to_dict()
    error = last_week_error = 0
    for r in forecast.mix_forecast_model(spark, root).fillna("none", ["ship_option_group"]).collect():
        actual = true.get((r.warehouse, r.target_date, r.ship_option_group), 0)
        before = true.get((r.warehouse, r.target_date - timedelta(days=7), r.ship_option_group), 0)
        error += abs(r.p - actual)
        last_week_error += abs(before - actual)
    assert 0 < error < last_week_error


def test_mix_model_learns_from_volume(spark):
    # One warehouse whose express share rises with the forecast, and one whose mix never changes.
    as_of, r = date(2026, 3, 20), np.random.default_rng(1)
    volume = [(w, as_of + timedelta(days=i), float(1000 * np.exp(r.normal(0, 0.3)))) for w in "AB" for i in range(-70, 7)]
    express = lambda w, v: 0.3 + (0.1 * np.log(v / 1000) if w == "A" else 0)
    shares = [(w, d, label, float(p)) for w, d, v in volume if d < as_of
              for label, p in (("SAME", express(w, v)), (None, 1 - express(w, v)))]
    got = models.mix_forecast(
        spark.createDataFrame(shares, "warehouse string, ship_day date, ship_option_group string, p double"),
        spark.createDataFrame(volume, "warehouse string, target_date date, published double"),
        as_of=as_of, targets=[as_of + timedelta(days=i) for i in range(7)],
    ).where("ship_option_group = 'SAME'").collect()
    assert len(got) == 14
    errors = {w: [abs(g.p - express(w, g.forecast_value)) for g in got if g.warehouse == w] for w in "AB"}
    assert max(errors["B"]) < 1e-9 and max(errors["A"]) < 0.04


def test_shares_sum_to_one_per_day(spark, data_dir):
    df = mix.daily_group_mix(spark, f"{data_dir}/sf0.01").groupBy("ship_day").agg(F.sum("p").alias("s"))
    assert all(abs(r.s - 1) < 1e-9 for r in df.collect())


def test_duplicated_items_change_no_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = read_table(spark, root, "shipment_items")
    options = read_table(spark, root, "option_groups")
    once = M.daily_mix(items, options, warehouse="ZQH1", legal_entity=407)
    twice = M.daily_mix(items.unionByName(items), options, warehouse="ZQH1", legal_entity=407)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
