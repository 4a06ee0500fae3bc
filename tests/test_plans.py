"""Plan shape: filters reach the scan, no row-at-a-time Python, no cartesian products."""

import os

import pytest

from fieldreport.plans import jobs

CORE = ["valid_tests", "doctor_metrics", "employee_doctor_report", "waterfall_standard", "waterfall_cascade",
        "waterfall_area_leaf", "waterfall_reconciled", "region_blocks", "stage_counts", "roster_quality"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.test_summary(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(df)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(status_code), IsNotNull(is_deleted), IsNotNull(camp_ts)" in text
    assert "EqualTo(status_code,200)" in text and "GreaterThanOrEqual(camp_ts" in text
    scan = [line for line in text.splitlines() if "user_tests" in line and "ReadSchema" in line][0]
    assert "created_ts" not in scan.split("ReadSchema")[1]


def test_tests_that_occur_once_are_left_out_before_whole_rows_are_compared(spark):
    from fieldreport import schemas
    from fieldreport.operators.audits import duplicate_test_records

    found = duplicate_test_records(spark.createDataFrame([], schemas.USER_TESTS))
    lines = found._jdf.queryExecution().analyzed().toString().splitlines()
    whole = next(k for k, line in enumerate(lines) if "Aggregate [" in line and "doctor_name" in line)
    assert any("LeftSemi" in line for line in lines[whole:])
