"""Sketch estimates stay inside their error bounds; the forecast beats guessing on a held-out month."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from fieldreport.operators import facts, forecast
from fieldreport.plans import jobs
from fieldreport.plans.context import job


def test_distinct_estimates_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    counted = facts.counted_tests(job(spark, root).inputs)
    exact = {(r[0], r[1]): r[2] for r in counted.groupBy(
        "tenant_id", F.trunc(F.to_date("camp_ts"), "month")).agg(F.count_distinct("doctor_id")).collect()}
    for r in jobs.approx_doctor_reach(spark, root).collect():
        true = exact[(r["tenant_id"], r["month"])]
        assert abs(r["doctors_estimate"] - true) <= 0.05 * true
    exact = {(r[0], r[1]): r[2] for r in counted.groupBy("tenant_id", F.to_date("camp_ts")).agg(
        F.count_distinct("emp_id")).collect()}
    for r in jobs.approx_daily_active_reps(spark, root).collect():
        true = exact[(r["tenant_id"], r["camp_date"])]
        assert abs(r["reps_estimate"] - true) <= 0.05 * true


def test_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    summary = jobs.employee_summary(spark, root).where(F.col("designation") == "mr")
    values = {}
    for r in summary.select("tenant_id", "total_camps").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_camp_quantiles(spark, root).collect():
        xs = sorted(values[r["tenant_id"]])
        n = len(xs)
        assert r["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_orgs_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    tests = facts.valid_tests(job(spark, root).inputs, job(spark, root).as_of)
    counts = {(r[0], r[1]): r[2] for r in tests.groupBy("tenant_id", "org_id").count().collect()}
    totals = {}
    for (t, _), n in counts.items():
        totals[t] = totals.get(t, 0) + n
    got = {(r[0], r[1]): r[2] for r in jobs.heavy_orgs(spark, root).collect()}
    for (t, o), n in counts.items():
        share = n / totals[t]
        if o is not None and share >= 0.01:
            assert abs(got[(t, o)] - share) <= 0.001
    assert all(counts[k] / totals[k[0]] >= 0.009 for k in got)


def test_forecast_beats_the_majority_guess_on_a_held_out_month(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    j = job(spark, root)
    as_of = dt.date(2026, 11, 12)
    scored = forecast.camp_shortfall_forecast(j.inputs, j.roster, as_of, train_months=2)
    outcome = forecast.monthly_progress(j.inputs, dt.date(2026, 11, 1), dt.datetime(2026, 11, 30, 23, 59, 59), 12)
    joined = (scored.join(outcome.where(F.col("month") == dt.date(2026, 11, 1)).select("tenant_id", "emp_id",
                                                                                    "camps_final"),
                          ["tenant_id", "emp_id"], "left")
              .select((F.coalesce("camps_final", F.lit(0)) < 4).alias("short"), "predicted_shortfall").collect())
    n = len(joined)
    correct = sum(r["short"] == r["predicted_shortfall"] for r in joined)
    shorts = sum(r["short"] for r in joined)
    assert n > 0 and correct / n >= max(shorts, n - shorts) / n
