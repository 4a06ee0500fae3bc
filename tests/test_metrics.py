"""Doctor metrics on a small made-up month: organisation merging, shared organisations, rounding."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldreport import schemas
from fieldreport.operators import facts
from fieldreport.plans import jobs
from fieldreport.sources.config import clean_tenant_config
from fieldreport.sources.tables import Inputs

AS_OF = dt.date(2024, 1, 28)


def ts(day, hour=10):
    return dt.datetime(2024, 1, day, hour)


def make_inputs(spark, rx_key):
    # Made-up rows: employee 4 sees doctor D1 at two organisations with equal counts.
    tests = [
        ("t1", "T", "4", "D1", "Dr One", "o1", ts(5), 200, 0, ts(5)),
        ("t1", "T", "4", "D1", "Dr One", "o1", ts(5), 200, 0, ts(5)),
        ("t2", "T", "4", "D1", "Dr One", "o1", ts(5, 11), 200, 0, ts(5)),
        ("t3", "T", "4", "D1", "Dr One", "o2", ts(6), 200, 0, ts(6)),
        ("t4", "T", "4", "D1", "Dr One", "o2", ts(6, 12), 200, 0, ts(6)),
        ("t5", "T", "4", "D1", "Dr One", "o2", ts(6, 13), 500, 0, ts(6)),
        ("t6", "T", "4", "D1", "Dr One", "o2", ts(28, 9), 200, 0, ts(28)),
        ("t7", "X", "4", "D1", "Dr One", "o1", ts(5), 200, 0, ts(5)),
    ]
    rx = [("r1", "T", "o1", ts(5), 0, '{"b": "3| 10"}', ts(5)),
          ("r2", "T", "o2", ts(6), 0, '{"b": "x|5"}', ts(6)),
          ("r3", "T", "o3", ts(6), 0, '{"b": "9|9"}', ts(6))]
    accounts = spark.createDataFrame([("T", "n", "active", ts(1))], schemas.ACCOUNTS)
    config = spark.createDataFrame([("T", "n", "p.json", rx_key)], schemas.TENANT_CONFIG)
    empty = spark.createDataFrame([], schemas.BUCKET_OBJECTS)
    return Inputs(accounts, config, empty, spark.createDataFrame(tests, schemas.USER_TESTS),
                  spark.createDataFrame(rx, schemas.RX_ENTRIES))


def metric_rows(spark, rx_key):
    inputs = make_inputs(spark, rx_key)
    df = facts.doctor_metrics(inputs, clean_tenant_config(inputs.tenant_config), AS_OF)
    return sorted((r["doc_total_camps"], r["total_tests"], r["total_rx"], r["total_strips"]) for r in df.collect())


def test_equal_counts_merge_with_a_key(spark):
    assert metric_rows(spark, "b") == [(1, 2, 3, 15)]


def test_no_key_keeps_organisations_apart(spark):
    assert metric_rows(spark, "  ") == [(1, 2, 0, 0), (1, 2, 0, 0)]


def test_whole_day_variant_counts_the_as_of_day(spark):
    inputs = make_inputs(spark, "b")
    df = facts.doctor_metrics_by_org(inputs, clean_tenant_config(inputs.tenant_config), AS_OF)
    got = sorted((r["org_id"], r["tests"], r["camps"], r["total_rx"], r["total_strips"]) for r in df.collect())
    assert got == [("o1", 2, 1, 3, 10), ("o2", 3, 2, None, 5)] or got == [("o1", 2, 1, 3, 10), ("o2", 3, 2, 0, 5)]


@pytest.mark.parametrize("whole_day,count", [(False, 5), (True, 6)])
def test_window_end(spark, whole_day, count):
    assert facts.valid_tests(make_inputs(spark, "b"), AS_OF, whole_day).count() == count


def test_wide_report_round_trips_to_the_doctor_lists(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    nested = {(r["tenant_id"], r["emp_id"]): (r["total_camps"], [tuple(d) for d in r["doctors"]])
              for r in jobs.employee_doctor_report(spark, root).collect()}
    wide = jobs.employee_doctor_wide(spark, root)
    slots = max(len(v[1]) for v in nested.values())
    assert f"Total Strips {slots}" in wide.columns and f"Doctor {slots + 1}" not in wide.columns
    for r in wide.collect():
        doctors = []
        for i in range(1, slots + 1):
            entry = tuple(r[f"{label} {i}"] for label in ("Doctor", "Doctor ID", "Doc Total Camps", "Total Tests",
                                                          "Total Rx", "Total Strips"))
            if r[f"Doctor ID {i}"] is not None or any(v is not None for v in entry):
                doctors.append(entry)
        assert nested[(r["tenant_id"], r["empId"])] == (r["Total Camps"], doctors)
    assert wide.where(F.col("Total Camps").isNull()).count() == sum(1 for v in nested.values() if not v[1])
