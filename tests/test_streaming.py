"""Streams end at the batch answer, resume from their checkpoint, and revise months for late rows."""

import os

import pyarrow.parquet as pq

from fieldreport import schemas
from fieldreport.operators import facts
from fieldreport.sources.tables import load_inputs
from fieldreport.streaming import live
from pyspark.sql import functions as F


def _batch_camps(spark, root):
    counted = facts.counted_tests(load_inputs(spark, root))
    return {(r["tenant_id"], r["emp_id"], r["month"]): (r["tests"], r["camps"]) for r in
            counted.groupBy("tenant_id", "emp_id", F.trunc(F.to_date("camp_ts"), "month").alias("month"))
            .agg(F.count_distinct("test_id").alias("tests"),
                 F.count_distinct(F.struct("doctor_id", "doctor_name", "org_id", F.to_date("camp_ts"))).alias("camps"))
            .collect()}


def _live(spark, root):
    accounts = load_inputs(spark, root).accounts
    return {(r["tenant_id"], r["emp_id"], r["month"]): (r["tests"], r["camps"])
            for r in live.live_employee_camps(spark, root, accounts).collect()}


def test_late_files_revise_and_resume(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    table = pq.read_table(os.path.join(src, "user_tests.parquet"))
    half = table.num_rows // 2
    root = os.path.join(scratch_dir, "tables")
    os.makedirs(os.path.join(root, "user_tests.parquet"))
    for name in ("accounts", "tenant_config", "bucket_objects", "rx_entries"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(root, f"{name}.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(root, "user_tests.parquet", "part-0.parquet"))
    first = _live(spark, root)
    assert first == _batch_camps(spark, root)
    # A second run with no new files resumes from the checkpoint and changes nothing.
    assert _live(spark, root) == first
    # Late rows arrive as a new file; earlier months are revised to the full answer.
    pq.write_table(table.slice(half), os.path.join(root, "user_tests.parquet", "part-1.parquet"))
    assert _live(spark, root) == _batch_camps(spark, root)


def test_on_time_counts_keep_late_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    accounts = load_inputs(spark, root).accounts
    result = live.daily_on_time_counts(spark, root, accounts)
    late = live.late_rows(spark, root)
    assert late.count() > 0
    assert result.agg(F.sum("late_tests")).first()[0] <= late.select("test_id").distinct().count()
    assert set(schemas.USER_TESTS.fieldNames()) >= {"created_ts", "camp_ts"}


def test_final_days_are_emitted_once_with_on_time_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    accounts = load_inputs(spark, root).accounts
    result = {(r["tenant_id"], r["camp_date"]): r["on_time_tests"]
              for r in live.daily_on_time_counts(spark, root, accounts).collect()}
    final = live.final_counts(spark, root).collect()
    keys = [(r["tenant_id"], r["camp_date"]) for r in final]
    assert final and len(keys) == len(set(keys))
    assert all(result[(r["tenant_id"], r["camp_date"])] == r["on_time_tests"] for r in final)
