"""A monthly run writes every report per tenant and month, and a rerun replaces rather than doubles."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from fieldreport.plans import jobs
from fieldreport.plans.run import Publication, published
from fieldreport.session import output_dir, side_by_side


def test_a_run_replaces_a_tenants_month_whole(spark):
    import datetime as dt

    def write(month, rows, tenants, finish=True):
        out = Publication(spark, month)
        out.write(spark.createDataFrame(rows, "tenant_id string, label string, n int"), "made_up", ["n"], ["label"])
        if finish:
            out.finish(spark.createDataFrame([(t,) for t in tenants], "tenant_id string"))

    def read():
        return sorted((r.month.month, r.tenant_id, r.label, r.n) for r in published(spark, "made_up").collect())

    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    write(may, [("A", "east", 1), ("A", "west", 2), ("B", "east", 3)], "AB")
    write(june, [("A", "east", 4)], "AB")
    write(may, [("A", "east", 5)], "A")  # A has lost its western region
    write(june, [("B", "east", 6)], "A")  # and all its rows of June; B is no part of this run
    write(may, [("B", "east", 7)], "B", finish=False)  # stopped before its end
    assert read() == [(5, "A", "east", 5), (5, "B", "east", 3)]


def test_small_folders_are_written_by_many_tasks_one_file_each(spark):
    import datetime as dt
    from pathlib import Path

    rows = spark.range(200).selectExpr("'A' AS tenant_id", "string(id % 40) AS label", "id AS n")
    out = Publication(spark, dt.date(2026, 5, 1))
    out.write(rows, "made_up_blocks", ["n"], ["label"], small=True)
    out.finish(spark.createDataFrame([("A",)], "tenant_id string"))
    files = list(Path(output_dir(spark), "made_up_blocks").rglob("part-*.parquet"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 4
    assert published(spark, "made_up_blocks").count() == 200


def test_small_folders_of_a_tenant_are_written_together(spark):
    import datetime as dt
    from pathlib import Path

    rows = spark.range(2000).selectExpr("string(id % 100) AS tenant_id", "string(id div 100) AS label", "id AS n")
    Publication(spark, dt.date(2026, 5, 1)).write(rows, "made_up_tenants", ["n"], ["label"], small=True)
    folder = Path(output_dir(spark), "made_up_tenants")
    files = [f.relative_to(folder).parts for f in folder.rglob("part-*.parquet")]
    parents = {(tenant, name.split("-")[1]) for _, tenant, *_, name in files}
    assert len(files) == 2000 and len(parents) <= 100 + 4 * spark.sparkContext.defaultParallelism


def test_steps_run_at_the_same_time_and_pass_errors_on(spark):
    both = threading.Barrier(2)
    side_by_side(lambda: both.wait(30), lambda: both.wait(30))
    with pytest.raises(ZeroDivisionError):
        side_by_side(lambda: 1 / 0, lambda: None)


def test_rerun_replaces_output(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = {r["tenant_id"]: r.asDict() for r in jobs.tenant_report_run(spark, root).collect()}
    reports = ["employee_doctor_report", "standard/waterfall", "standard/region_summary", "standard/off_role",
               "standard/region_blocks", "stage_counts", "standard/manifest", "standard/column_widths"]
    counts = {r: published(spark, r).count() for r in reports}
    second = {r["tenant_id"]: r.asDict() for r in jobs.tenant_report_run(spark, root).collect()}
    assert first == second
    assert {r: published(spark, r).count() for r in reports} == counts
    tenants = {r["tenant_id"] for r in published(spark, "standard/waterfall").select("tenant_id").distinct()
               .collect()}
    assert tenants == set(first)


def test_each_preset_writes_its_waterfall(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name, fn in [("reconciled", jobs.reconciled_report_run), ("cascade", jobs.cascade_report_run),
                     ("area_leaf", jobs.area_leaf_report_run)]:
        manifest = fn(spark, root)
        assert manifest.count() >= 1
        wf = published(spark, f"{name}/waterfall")
        assert wf.count() > 0
        assert wf.groupBy("month", "tenant_id", "row_order").count().where(F.col("count") > 1).count() == 0


def test_refresh_rebuilds_listed_months(spark, data_dir):
    import datetime as dt

    from fieldreport.plans.run import month_report_date

    assert month_report_date(dt.date(2026, 11, 1), dt.date(2026, 12, 20)) == dt.date(2026, 11, 30)
    assert month_report_date(dt.date(2026, 12, 1), dt.date(2026, 12, 20)) == dt.date(2026, 12, 20)
    root = os.path.join(data_dir, "sf0.001")
    scope = jobs.report_refresh_scope(spark, root)
    months = {r["month"].isoformat() for r in scope.collect()}
    written = {str(r["month"]) for r in published(spark, "standard/manifest").select("month").distinct()
               .collect()}
    assert months and months <= written


def test_written_waterfall_carries_line_styles(spark, data_dir):
    jobs.tenant_report_run(spark, os.path.join(data_dir, "sf0.001"))
    wf = published(spark, "standard/waterfall")
    styles = {(r["designation"], r["fill"], r["bold"]) for r in wf.select("designation", "fill", "bold").distinct()
              .collect()}
    assert ("mr", "FFFFFF", False) in styles and ("sm", "E4DFEC", True) in styles
    widths = published(spark, "standard/column_widths")
    assert widths.where(F.col("width") < 10).count() == 0


def test_an_assigned_run_replaces_other_presets_and_leaves_other_tenants(spark, data_dir):
    from fieldreport.plans.context import job
    from fieldreport.plans.run import run_assigned

    root = os.path.join(data_dir, "sf0.001")
    everyone = sorted(r["tenant_id"] for r in jobs.tenant_report_run(spark, root).collect())
    moved = everyone[0]
    rows = run_assigned(job(spark, root), spark.createDataFrame([(moved, "cascade")], "tenant_id string, preset string")).collect()
    assert [(r["tenant_id"], r["preset"]) for r in rows] == [(moved, "cascade")]
    month = F.col("month") == F.lit(job(spark, root).as_of.replace(day=1))

    def holders(report):
        return {r["tenant_id"] for r in published(spark, report).where(month).select("tenant_id").distinct().collect()}

    assert moved in holders("cascade/waterfall") and moved not in holders("standard/waterfall")
    assert holders("standard/waterfall") == set(everyone[1:]) and holders("employee_doctor_report") == set(everyone)


def test_regions_are_built_once_for_their_report_and_its_widths(spark, data_dir, monkeypatch):
    from fieldreport.plans import run
    from fieldreport.plans.context import job

    month, seen = run.MonthRun(job(spark, os.path.join(data_dir, "sf0.001"))), []
    monkeypatch.setattr(run.Publication, "write", lambda out, df, report, *rest, **more: seen.append((report, df)))
    run.write_preset(month, run.PRESETS["reconciled"], month.manifest(), run.Publication(spark, month.job.as_of))
    regions = dict(seen)["reconciled/region_summary"]
    assert "Join" not in regions._jdf.queryExecution().analyzed().toString()
