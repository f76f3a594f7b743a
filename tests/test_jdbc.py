"""The database reader's statements and range splits, checked without a database."""

from datetime import date

import duckdb

from shipplan.sources.jdbc import date_range_predicates, demand_selection_sql


def test_ranges_cover_each_day_once():
    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-12-01', DATE '2026-05-01', "
                "INTERVAL 1 DAY) r(d) UNION ALL SELECT NULL")
    preds = date_range_predicates("d", date(2026, 1, 1), date(2026, 3, 31), 7)
    assert len(preds) == 7
    hits = con.execute("SELECT " + " + ".join(f"CAST(({p}) IS TRUE AS INT)" for p in preds) + " FROM t").fetchall()
    assert all(h[0] == 1 for h in hits)


def test_selection_statement_filters_and_deduplicates():
    con = duckdb.connect()
    con.execute("CREATE TABLE f (region VARCHAR, org VARCHAR, forecast_date DATE, target_date DATE, fc VARCHAR, "
                "flow VARCHAR, metric_name VARCHAR, metric_value DOUBLE)")
    # Made-up forecast rows for the test: a repeat, an out-of-horizon day and another metric.
    con.execute("INSERT INTO f VALUES ('R','O','2026-03-19','2026-03-20','W','OUTBOUND','M',1),"
                "('R','O','2026-03-19','2026-03-20','W','OUTBOUND','M',1),"
                "('R','O','2026-03-19','2026-03-24','W','OUTBOUND','M',1),"
                "('R','O','2026-03-19','2026-03-21','W','OUTBOUND','X',1)")
    sql = demand_selection_sql("f", as_of=date(2026, 3, 20), days_ahead=3, metric="M")
    assert con.execute(sql).fetchall() == [("R", "O", date(2026, 3, 19), date(2026, 3, 20), "W", "OUTBOUND", "M", 1.0)]
