"""One function per report or audit: (spark, root, parameters...) -> DataFrame.

`root` is the folder holding the input tables (`<root>/<table>.parquet`). Date
parameters default to the latest camp day on record (`as_of`), so a call without
parameters reports the current month to date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport.functions.window import as_date, as_datetime, day_start, ts_literal
from fieldreport.operators import activity, approx, audits, facts, forecast, labels
from fieldreport.operators import hierarchy as h
from fieldreport.operators import waterfall as wf
from fieldreport.plans import run
from fieldreport.plans.context import Job, job
from fieldreport.presets import PRESETS
from fieldreport.sources import catalog
from fieldreport.sources import roster as rosters
from fieldreport.sources.config import clean_tenant_config
from fieldreport.sources.tables import load_inputs
from fieldreport.session import materialize
from fieldreport.streaming import live

DEFAULT_HISTORY_START = dt.date(2026, 9, 1)


def _metrics(j: Job) -> DataFrame:
    return facts.doctor_metrics(j.inputs, j.config, j.as_of)


def _counts(j: Job) -> DataFrame:
    return facts.doctor_counts(facts.test_summary(facts.valid_tests(j.inputs, j.as_of)), j.config)


def _camps(j: Job) -> DataFrame:
    """Month-to-date camps per employee, materialized: every hierarchy report starts here."""
    return materialize(facts.employee_camps(_counts(j)))


def _summary(j: Job, quota: int = 4) -> DataFrame:
    return h.employee_summary(j.roster, _camps(j), quota)


def _relabelled(j: Job) -> DataFrame:
    return h.relabel_stray_managers(_summary(j))


# Sources and configuration

def tenant_config_load(spark: SparkSession, root: str) -> DataFrame:
    return clean_tenant_config(load_inputs(spark, root).tenant_config)


def source_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.json_objects(load_inputs(spark, root).bucket_objects)


def roster_load(spark: SparkSession, root: str) -> DataFrame:
    j = job(spark, root)
    return j.roster


def config_validation(spark: SparkSession, root: str) -> DataFrame:
    j = job(spark, root)
    return audits.config_validation(j.config, j.inputs)


def roster_quality(spark: SparkSession, root: str) -> DataFrame:
    j = job(spark, root)
    return audits.roster_quality(j.config, j.inputs.bucket_objects)


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    j = job(spark, root)
    return audits.roster_changes(j.config, j.inputs.bucket_objects, j.roster)


# Facts

def valid_tests(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.valid_tests(j.inputs, j.as_of)


def valid_rx(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.valid_rx(j.inputs, j.as_of)


def rx_value_parse(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.rx_value_parse(j.inputs, j.config, j.as_of)


def test_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.test_summary(facts.valid_tests(j.inputs, j.as_of))


def rx_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.rx_summary(facts.rx_value_parse(j.inputs, j.config, j.as_of))


def doctor_metrics(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _metrics(job(spark, root, as_of))


def doctor_metrics_by_org(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.doctor_metrics_by_org(j.inputs, j.config, j.as_of)


def rx_credit_split(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return facts.rx_credit_split(j.inputs, j.config, j.as_of)


def employee_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return facts.employee_totals(_metrics(job(spark, root, as_of)))


def camps_as_known_at(spark: SparkSession, root: str, as_of=None, known_at=None) -> DataFrame:
    """employee_totals as a run at `known_at` saw them (default: the end of the as_of day)."""
    j = job(spark, root, as_of)
    cutoff = as_datetime(known_at) if known_at is not None else day_start(j.as_of) + dt.timedelta(days=1)
    seen = F.col("created_ts") <= ts_literal(cutoff)
    inputs = j.inputs.replace(user_tests=j.inputs.user_tests.where(seen), rx_entries=j.inputs.rx_entries.where(seen))
    return facts.employee_totals(facts.doctor_metrics(inputs, j.config, j.as_of))


def employee_doctor_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The base report for every configured tenant, also written as one dataset partition per tenant."""
    j = job(spark, root, as_of)
    report = materialize(facts.employee_doctor_report(j.roster, _metrics(j)))
    out = run.Publication(spark, j.as_of.replace(day=1))
    out.write(report, "employee_doctor_report", ["emp_id"])
    out.finish(j.config)
    return report


def employee_doctor_wide(spark: SparkSession, root: str, as_of=None, slots: int | None = None) -> DataFrame:
    """The base report in the spreadsheet layout, one column group per doctor slot.

    slots: how many groups the layout has; more doctors than that are an error. By default the busiest
    employee decides.
    """
    j = job(spark, root, as_of)
    report = materialize(facts.employee_doctor_report(j.roster, _metrics(j)))
    return facts.wide_report(report, slots if slots is not None else facts.slot_count(report))


def month_fact_extract(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write the month's test and prescription rows by tenant and camp day; return the counts.

    `run.published(spark, "facts/user_tests")` reads them back; a rerun replaces the month whole.
    """
    j = job(spark, root, as_of)
    tests = activity.qualifying_rows(j.inputs.user_tests, j.inputs.accounts, j.as_of)
    rx = activity.qualifying_rows(j.inputs.rx_entries, j.inputs.accounts, j.as_of)
    out = run.Publication(spark, j.as_of.replace(day=1))
    for name, df in (("user_tests", tests), ("rx_entries", rx)):
        out.write(df.withColumn("camp_date", F.to_date("camp_ts")), f"facts/{name}", [], ["camp_date"])
    out.finish(j.inputs.accounts.select(F.col("account_id").alias("tenant_id")))
    return activity.fact_day_counts(tests, rx)


# Activity views

def doctor_coverage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.doctor_coverage(facts.valid_tests(j.inputs, j.as_of))


def brand_rx_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.brand_rx_totals(facts.valid_rx(j.inputs, j.as_of), j.config)


def daily_camp_series(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.daily_camp_series(facts.valid_tests(j.inputs, j.as_of))


def off_role_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.off_role_activity(j.roster, _counts(j), "mr")


def off_role_activity_area_leaf(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.off_role_activity(j.roster, _counts(j), "abm")


def idle_employees(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.idle_employees(j.roster, facts.valid_tests(j.inputs, j.as_of))


def doctor_retention(spark: SparkSession, root: str) -> DataFrame:
    return activity.doctor_retention(facts.counted_tests(load_inputs(spark, root)))


def misfiled_activity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    keys = rosters.roster_rows(rosters.roster_documents(j.config, j.inputs.bucket_objects)).select("tenant_id", "emp_id")
    return activity.misfiled_activity(facts.valid_tests(j.inputs, j.as_of), keys, j.roster)


def region_attainment(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.region_attainment(j.roster, facts.test_summary(facts.valid_tests(j.inputs, j.as_of)))


def monthly_attainment_history(spark: SparkSession, root: str, as_of=None,
                               from_month=DEFAULT_HISTORY_START) -> DataFrame:
    j = job(spark, root, as_of)
    return activity.monthly_attainment_history(j.inputs, j.roster, as_date(from_month), j.as_of)


# Hierarchy

def employee_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _summary(job(spark, root, as_of))


def stray_manager_relabel(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _relabelled(job(spark, root, as_of)).select(*h.RELABEL_COLUMNS)


def name_rollup(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return h.name_rollup(_relabelled(job(spark, root, as_of)))


def summary_with_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = _relabelled(job(spark, root, as_of))
    return h.summary_with_totals(r, h.name_rollup(r)).select(*h.RELABEL_COLUMNS, "execution_percent")


def vacant_area_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return h.vacant_area_rows(_relabelled(job(spark, root, as_of)))


def vacant_region_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    r = _relabelled(job(spark, root, as_of))
    return h.vacant_region_rows(h.summary_with_totals(r, h.name_rollup(r)))


def path_rollup(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return h.path_rollup(_summary(job(spark, root, as_of)))


def area_leaf_rollup(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return h.area_leaf_rollup(h.area_leaf_rows(j.roster, _camps(j)))


def cascade_quota(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return wf.cascade_quota(j.roster, _camps(j))


def distinct_managers(spark: SparkSession, root: str) -> DataFrame:
    return h.distinct_managers(job(spark, root).roster)


def missing_managers(spark: SparkSession, root: str) -> DataFrame:
    return h.missing_managers(job(spark, root).roster)


def namesake_managers(spark: SparkSession, root: str) -> DataFrame:
    return h.namesake_managers(job(spark, root).roster)


def stray_assignments(spark: SparkSession, root: str) -> DataFrame:
    return h.stray_assignments(job(spark, root).roster)


def placeholder_managers(spark: SparkSession, root: str) -> DataFrame:
    return h.placeholder_managers(job(spark, root).roster)


def placeholder_rollup(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return h.placeholder_rollup(j.roster, _summary(j, PRESETS["reconciled"].mr_quota))


# Waterfalls and their side reports

def waterfall_standard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return wf.waterfall_standard(j.roster, _camps(j))


def waterfall_reconciled(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return wf.waterfall_reconciled(j.roster, _camps(j))


def waterfall_cascade(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return wf.waterfall_cascade(j.roster, _camps(j))


def waterfall_area_leaf(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return wf.waterfall_area_leaf(j.roster, _camps(j))


def waterfall_cascade_by_path(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The waterfall of medical representatives in which each level adds up to the tenant's total."""
    j = job(spark, root, as_of)
    return wf.waterfall_by_path(j.roster, _camps(j))


def waterfall_area_leaf_by_path(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The waterfall of area managers in which each level adds up to the tenant's total."""
    j = job(spark, root, as_of)
    return wf.waterfall_by_path(j.roster, _camps(j), "abm")


def region_summary(spark: SparkSession, root: str, as_of=None, preset: str = "standard") -> DataFrame:
    j = job(spark, root, as_of)
    camps = _camps(j)
    p = PRESETS[preset]
    builders = {"standard": wf.waterfall_standard, "reconciled": wf.waterfall_reconciled,
                "cascade": wf.waterfall_cascade, "area_leaf": wf.waterfall_area_leaf}
    return run.region_summary(p, builders[preset](j.roster, camps), j.roster, camps)


def region_blocks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The standard waterfall in blocks per regional manager, also written as one output per label."""
    j = job(spark, root, as_of)
    blocks = materialize(labels.region_blocks(wf.waterfall_standard(j.roster, _camps(j))))
    out = run.Publication(spark, j.as_of.replace(day=1))
    out.write(blocks, "standard/region_blocks", ["row_order"], ["label"], small=True)
    out.finish(j.config)
    return blocks


def region_sheet_labels(spark: SparkSession, root: str) -> DataFrame:
    return labels.region_sheet_labels(job(spark, root).roster)


def row_style(spark: SparkSession, root: str) -> DataFrame:
    return labels.row_style(job(spark, root).roster)


def column_widths(spark: SparkSession, root: str, as_of=None, preset: str = "standard") -> DataFrame:
    """Widths for every report of a preset, per tenant and column, those of the doctors included."""
    p, month = PRESETS[preset], run.MonthRun(job(spark, root, as_of))
    waterfall = materialize(month.waterfall(p))
    return month.column_widths(p, waterfall, month.region_summary(p, waterfall), month.off_role(p))


# Runs

def tenant_report_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run.run_month(job(spark, root, as_of), "standard")


def reconciled_report_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run.run_month(job(spark, root, as_of), "reconciled")


def cascade_report_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run.run_month(job(spark, root, as_of), "cascade")


def area_leaf_report_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return run.run_month(job(spark, root, as_of), "area_leaf")


def stage_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    tested = materialize(facts.test_groups(facts.valid_tests(j.inputs, j.as_of)))
    counts = facts.doctor_counts(tested.drop("rows"), j.config)
    stages = {
        "roster": j.roster,
        "valid_tests": tested.select("tenant_id", "rows"),
        "valid_rx": facts.valid_rx(j.inputs, j.as_of),
        "test_groups": tested.select("tenant_id"),
        "doctor_metrics": counts,
        "base_report": facts.report_totals(j.roster, counts),
        "off_role": activity.off_role_activity(j.roster, counts, "mr"),
    }
    return run.stage_counts(j, stages)


# Audits

def rx_parse_failures(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unreadable prescription rows of the month, also written to the quarantine output."""
    j = job(spark, root, as_of)
    failures = audits.rx_parse_failures(j.inputs, j.config, j.as_of)
    out = run.Publication(spark, j.as_of.replace(day=1))
    out.write(failures, "quarantine/rx_parse_failures", ["rx_id"])
    out.finish(j.config)
    return failures


def unknown_employee_tests(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return audits.unknown_employee_tests(facts.valid_tests(j.inputs, j.as_of), j.config, j.roster,
                                         j.inputs.bucket_objects)


def orphan_rx(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return audits.orphan_rx(facts.rx_value_parse(j.inputs, j.config, j.as_of), facts.valid_tests(j.inputs, j.as_of))


def duplicate_test_records(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_test_records(load_inputs(spark, root).user_tests)


def doctor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.doctor_name_variants(load_inputs(spark, root).user_tests)


def shared_org_fanout(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    groups = facts.test_summary(facts.valid_tests(j.inputs, j.as_of))
    return audits.shared_org_fanout(groups, facts.rx_value_parse(j.inputs, j.config, j.as_of), j.config)


def rx_key_variants(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return audits.rx_key_variants(j.inputs, j.config, j.as_of)


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrival_audit(facts.counted_tests(load_inputs(spark, root)))


def report_refresh_scope(spark: SparkSession, root: str, last_run_ts=None, rebuild: bool = True) -> DataFrame:
    """Tenant months changed since `last_run_ts` (default: the end of the latest camp day).

    With `rebuild`, the reports of every listed tenant month are rebuilt and replace their
    earlier outputs; the scope is returned either way.
    """
    j = job(spark, root)
    last = as_datetime(last_run_ts) if last_run_ts is not None else day_start(j.as_of) + dt.timedelta(days=1)
    scope = materialize(audits.report_refresh_scope(j.inputs, last))
    if rebuild:
        run.refresh_months(j, scope)
    return scope


# Approximate and predictive views

def approx_doctor_reach(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_doctor_reach(facts.counted_tests(load_inputs(spark, root)))


def approx_daily_active_reps(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_reps(facts.counted_tests(load_inputs(spark, root)))


def approx_camp_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    s = _summary(job(spark, root, as_of))
    return approx.approx_camp_quantiles(s.where(F.col("designation") == "mr"))


def heavy_orgs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return approx.heavy_orgs(facts.valid_tests(j.inputs, j.as_of))


def camp_shortfall_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = job(spark, root, as_of)
    return forecast.camp_shortfall_forecast(j.inputs, j.roster, j.as_of)


# Streams

def live_employee_camps(spark: SparkSession, root: str) -> DataFrame:
    return live.live_employee_camps(spark, root, load_inputs(spark, root).accounts)


def live_org_rx_totals(spark: SparkSession, root: str) -> DataFrame:
    j = job(spark, root)
    return live.live_org_rx_totals(spark, root, j.inputs.accounts, j.config)


def daily_on_time_counts(spark: SparkSession, root: str) -> DataFrame:
    return live.daily_on_time_counts(spark, root, load_inputs(spark, root).accounts)
