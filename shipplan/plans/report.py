"""Report jobs over carrier plan output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipplan.functions import day_column_name
from shipplan.operators import report as R
from shipplan.operators import sketches as S
from shipplan.session import run_dir
from shipplan.settings import STANDARD_RUN, RunSettings
from shipplan.sources import read_report_file, read_table, write_report


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_output")


def _run_rows(spark: SparkSession, root: str, run: RunSettings) -> DataFrame:
    return R.run_rows(_plan(spark, root), title=run.title, scenario=run.scenario)


def carrier_day_pivot(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Packages per carrier, sort code and cut-off time, one column per report day."""
    return R.carrier_report(_plan(spark, root), title=run.title, scenario=run.scenario, days=run.report_days)


def _write_report(spark, root, run, *, legacy: bool, single_file: bool, path: str | None, name: str) -> DataFrame:
    out = path or run_dir(spark, name)
    write_report(carrier_day_pivot(spark, root, run), out, legacy=legacy, single_file=single_file)
    columns = [day_column_name(d) for d in run.report_days]
    return read_report_file(spark, out, columns, legacy=legacy)


def report_export(
    spark: SparkSession,
    root: str,
    run: RunSettings = STANDARD_RUN,
    *,
    path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the report in the legacy layout (row numbers, blank before the time); read it back."""
    return _write_report(spark, root, run, legacy=True, single_file=single_file, path=path, name="report-export")


def carrier_report_run(
    spark: SparkSession,
    root: str,
    run: RunSettings = STANDARD_RUN,
    *,
    path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Whole report run: pivot one plan run, write the CSV report and read it back."""
    return _write_report(spark, root, run, legacy=False, single_file=single_file, path=path, name="report-run")


def all_runs_carrier_pivot(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """The carrier report of every run and scenario at once, days counted from each run's date."""
    return R.all_runs_report(_plan(spark, root), n_days=run.days_ahead)


def carrier_daily_totals(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Packages per run, scenario, carrier and cut-off day over all runs."""
    return R.daily_totals(_plan(spark, root))


def scenario_vs_baseline(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Scenario minus baseline packages per carrier, sort code and day of one run."""
    return R.scenario_difference(_plan(spark, root), title=run.title, scenario=run.scenario, baseline=run.baseline)


def cutoff_load_profile(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Packages per cut-off time of day for each carrier of one run."""
    return R.cutoff_profile(_run_rows(spark, root, run))


def top_sort_codes(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """The ten sort codes with most packages per carrier on the run's report days."""
    return R.top_sort_codes(_run_rows(spark, root, run), days=run.report_days, k=10)


def plan_run_summary(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Size and span of every plan run and scenario."""
    return R.run_summary(_plan(spark, root))


def report_rollup(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Report totals at sort-code, carrier and grand-total level."""
    return R.rollup_totals(_run_rows(spark, root, run), days=run.report_days)


def cut_off_times(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Distinct cut-off times per carrier and sort code of one run, with their day counts."""
    return R.cutoff_times(_run_rows(spark, root, run))


def plan_rows_outside_window(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Rows of one run outside the report days, which show only as empty report cells."""
    return R.outside_window(_run_rows(spark, root, run), days=run.report_days)


def carrier_share_by_day(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Each carrier's share of one run's planned packages per day."""
    return R.carrier_shares(_run_rows(spark, root, run))


def cutoff_packages_quantiles(spark: SparkSession, root: str, run: RunSettings = STANDARD_RUN) -> DataFrame:
    """Approximate quantiles of planned packages per plan row for each carrier."""
    rows = _plan(spark, root).where(F.col("nb_packages").isNotNull())
    return S.quantiles(rows, ["carrier"], "nb_packages", "n_rows")


# Reference SQL (DuckDB dialect) for the standard run, over views named after the
# input tables. Tests compare the jobs above with these.

_RUN_ROWS_SQL = """
SELECT * FROM plan_output WHERE simulation_title = 'plan-ZQH1-2026-03-20' AND scenario_id = 'scenario'
"""

CARRIER_DAY_PIVOT_SQL = f"""
SELECT carrier, sort_code, strftime(cpt_datetime, '%H:%M') AS cpt_time,
       CAST(sum(CASE WHEN CAST(cpt_datetime AS DATE) = DATE '2026-03-20' THEN nb_packages END) AS BIGINT)
         AS date_2026_03_20,
       CAST(sum(CASE WHEN CAST(cpt_datetime AS DATE) = DATE '2026-03-21' THEN nb_packages END) AS BIGINT)
         AS date_2026_03_21,
       CAST(sum(CASE WHEN CAST(cpt_datetime AS DATE) = DATE '2026-03-22' THEN nb_packages END) AS BIGINT)
         AS date_2026_03_22
FROM ({_RUN_ROWS_SQL})
GROUP BY 1, 2, 3
"""

CARRIER_REPORT_RUN_SQL = CARRIER_DAY_PIVOT_SQL

ALL_RUNS_CARRIER_PIVOT_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(regexp_extract(simulation_title, '^[^-]*-[^-]*-(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS run_date
  FROM plan_output
)
SELECT simulation_title, scenario_id, carrier, sort_code, strftime(cpt_datetime, '%H:%M') AS cpt_time,
       CAST(sum(CASE WHEN CAST(cpt_datetime AS DATE) = run_date THEN nb_packages END) AS BIGINT) AS day_0,
       CAST(sum(CASE WHEN CAST(cpt_datetime AS DATE) = run_date + 1 THEN nb_packages END) AS BIGINT) AS day_1,
       CAST(sum(CASE WHEN CAST(cpt_datetime AS DATE) = run_date + 2 THEN nb_packages END) AS BIGINT) AS day_2
FROM r WHERE run_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

CARRIER_DAILY_TOTALS_SQL = """
SELECT simulation_title, scenario_id, carrier, CAST(cpt_datetime AS DATE) AS day,
       CAST(sum(nb_packages) AS BIGINT) AS nb_packages, CAST(count(*) AS BIGINT) AS n_rows
FROM plan_output GROUP BY 1, 2, 3, 4
"""

SCENARIO_VS_BASELINE_SQL = """
WITH c AS (
  SELECT carrier, sort_code, CAST(cpt_datetime AS DATE) AS day,
         CAST(coalesce(sum(CASE WHEN scenario_id = 'scenario' THEN nb_packages END), 0) AS BIGINT) AS scenario_packages,
         CAST(coalesce(sum(CASE WHEN scenario_id = 'baseline' THEN nb_packages END), 0) AS BIGINT) AS baseline_packages
  FROM plan_output
  WHERE simulation_title = 'plan-ZQH1-2026-03-20' AND scenario_id IN ('scenario', 'baseline')
  GROUP BY 1, 2, 3
)
SELECT c.*, scenario_packages - baseline_packages AS diff FROM c
"""

CUTOFF_LOAD_PROFILE_SQL = f"""
WITH c AS (
  SELECT carrier, strftime(cpt_datetime, '%H:%M') AS cpt_time, CAST(sum(nb_packages) AS BIGINT) AS nb_packages
  FROM ({_RUN_ROWS_SQL}) GROUP BY 1, 2
)
SELECT c.*, CASE WHEN sum(nb_packages) OVER w = 0 THEN NULL ELSE nb_packages / sum(nb_packages) OVER w END AS share
FROM c WINDOW w AS (PARTITION BY carrier)
"""

TOP_SORT_CODES_SQL = f"""
WITH c AS (
  SELECT carrier, sort_code, CAST(sum(nb_packages) AS BIGINT) AS total
  FROM ({_RUN_ROWS_SQL})
  WHERE CAST(cpt_datetime AS DATE) IN (DATE '2026-03-20', DATE '2026-03-21', DATE '2026-03-22')
    AND sort_code IS NOT NULL AND nb_packages IS NOT NULL
  GROUP BY 1, 2
),
r AS (
  SELECT carrier, CAST(row_number() OVER (PARTITION BY carrier ORDER BY total DESC,
         sort_code) AS INTEGER) AS rank, sort_code, total
  FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

PLAN_RUN_SUMMARY_SQL = """
SELECT simulation_title, scenario_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT carrier) AS BIGINT) AS n_carriers,
       CAST(count(DISTINCT sort_code) AS BIGINT) AS n_sort_codes,
       min(cpt_datetime) AS first_cutoff, max(cpt_datetime) AS last_cutoff,
       CAST(sum(nb_packages) AS BIGINT) AS nb_packages
FROM plan_output GROUP BY 1, 2
"""

REPORT_ROLLUP_SQL = f"""
WITH r AS (
  SELECT * FROM ({_RUN_ROWS_SQL})
  WHERE CAST(cpt_datetime AS DATE) BETWEEN DATE '2026-03-20' AND DATE '2026-03-22'
)
SELECT 'sort_code' AS level, carrier, sort_code, CAST(sum(nb_packages) AS BIGINT) AS nb_packages
FROM r GROUP BY carrier, sort_code
UNION ALL
SELECT 'carrier', carrier, NULL, CAST(sum(nb_packages) AS BIGINT) FROM r GROUP BY carrier
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(nb_packages) AS BIGINT) FROM r
"""

CUT_OFF_TIMES_SQL = f"""
SELECT carrier, sort_code, strftime(cpt_datetime, '%H:%M') AS cpt_time,
       CAST(count(DISTINCT CAST(cpt_datetime AS DATE)) AS BIGINT) AS n_days
FROM ({_RUN_ROWS_SQL}) GROUP BY 1, 2, 3
"""

PLAN_ROWS_OUTSIDE_WINDOW_SQL = f"""
SELECT carrier, CAST(cpt_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(nb_packages) AS BIGINT) AS nb_packages
FROM ({_RUN_ROWS_SQL})
WHERE CAST(cpt_datetime AS DATE) < DATE '2026-03-20' OR CAST(cpt_datetime AS DATE) > DATE '2026-03-22'
GROUP BY 1, 2
"""

CARRIER_SHARE_BY_DAY_SQL = f"""
WITH c AS (
  SELECT CAST(cpt_datetime AS DATE) AS day, carrier, CAST(sum(nb_packages) AS BIGINT) AS nb_packages
  FROM ({_RUN_ROWS_SQL}) WHERE nb_packages IS NOT NULL GROUP BY 1, 2
)
SELECT c.*, CASE WHEN sum(nb_packages) OVER w = 0 THEN NULL ELSE nb_packages / sum(nb_packages) OVER w END AS share
FROM c WINDOW w AS (PARTITION BY day)
"""
