"""The four presets on one small hand-checked team.

Sam (SM) leads Rae (RBM), who leads Ali (ABM). Ali's team is M1 and M2; M3 is filed
under an ABM "Gone" who is not in the roster, so M3 is an orphan. A Training row is
dropped by the roster loader and is left out here.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldreport import schemas
from fieldreport.operators import facts
from fieldreport.operators import waterfall as wf
from fieldreport.plans import jobs
from fieldreport.plans.context import Job
from fieldreport.sources.tables import Inputs

ROSTER = [
    ("T", "1", "Sam", "SM", "Sam", "Sam", "Sam"),
    ("T", "2", "Rae", "RBM", "Rae", "Rae", "Sam"),
    ("T", "3", "Ali", "ABM", "Ali", "Rae", "Sam"),
    ("T", "4", "M1", "MR", "Ali", "Rae", "Sam"),
    ("T", "5", "M2", "MR", "Ali", "Rae", "Sam"),
    ("T", "6", "M3", "MR", "Gone", "Rae", "Sam"),
]
CAMPS = [("T", "3", 1), ("T", "4", 1), ("T", "6", 2)]


@pytest.fixture()
def team(spark):
    roster = spark.createDataFrame(
        [r + ("S", "C", "H", None) for r in ROSTER],
        "tenant_id string, emp_id string, name string, designation string, abm_name string, rbm_name string, "
        "sm_name string, state string, city string, hq string, region_list string")
    camps = spark.createDataFrame(CAMPS, "tenant_id string, emp_id string, total_camps bigint")
    return roster, camps


def lines(df):
    rows = df.orderBy("row_order").collect()
    return [(r["name"], r["designation"], r["total_camps"], r["expected_camps"], r["execution_percent"]) for r in rows]


def test_standard(team):
    assert lines(wf.waterfall_standard(*team)) == [
        ("M1", "mr", 1, 4, 25), ("M2", "mr", 0, 4, 0), ("Ali", "abm", 1, 8, 12),
        ("M3", "mr", 2, 4, 50), ("Vacant (Rae)", "abm", 2, 4, 50), ("Rae", "rbm", 3, 12, 25),
        ("Sam", "sm", 3, 12, 25)]


def test_reconciled(team):
    assert lines(wf.waterfall_reconciled(*team)) == [
        ("M1", "mr", 1, 2, 50), ("M2", "mr", 0, 2, 0), ("Ali", "abm", 1, 4, 25),
        ("M3", "mr", 2, 2, 100), ("Vacant (Rae)", "abm", 2, 2, 100), ("Rae", "rbm", 3, 6, 50),
        ("Sam", "rbm", 0, 0, 0), ("Sam", "sm", 3, 6, 50)]


def test_cascade(team):
    assert lines(wf.waterfall_cascade(*team)) == [
        ("M1", "mr", 1, 0, 0), ("M2", "mr", 0, 0, 0), ("Ali", "abm", 1, 2, 50),
        ("M3", "mr", 2, 0, 0), ("Vacant (Rae)", "abm", 2, 2, 100), ("Rae", "rbm", 1, 4, 25),
        ("Sam", "sm", 1, 4, 25)]


def test_area_leaf(team):
    assert lines(wf.waterfall_area_leaf(*team)) == [
        ("Ali", "abm", 1, 4, 25), ("Rae", "rbm", 1, 4, 25), ("Sam", "sm", 1, 4, 25)]


def test_placeholder_kind(team):
    kinds = {(r["name"], r["designation"]): r["row_kind"] for r in wf.waterfall_reconciled(*team).collect()}
    assert kinds[("Sam", "rbm")] == "placeholder"
    assert kinds[("Vacant (Rae)", "abm")] == "vacant"


@pytest.mark.parametrize("name", ["waterfall_standard", "waterfall_reconciled", "waterfall_cascade",
                                  "waterfall_area_leaf"])
def test_row_order_is_dense_per_tenant(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    stats = df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("row_order").alias("d"),
                                        F.min("row_order").alias("lo"), F.max("row_order").alias("hi")).collect()
    assert stats and all(r["n"] == r["d"] == r["hi"] and r["lo"] == 1 for r in stats)


def test_every_mr_appears_once_in_the_standard_waterfall(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    mr = jobs.employee_summary(spark, root).where(F.col("designation") == "mr").select("tenant_id", "emp_id")
    shown = jobs.waterfall_standard(spark, root).where(F.col("designation") == "mr").select("tenant_id", "emp_id")
    assert sorted(mr.collect()) == sorted(shown.collect())


def test_path_rollup_levels_add_up(spark, data_dir):
    df = jobs.path_rollup(spark, os.path.join(data_dir, "sf0.01"))
    sums = df.groupBy("tenant_id", "level").agg(F.sum("total_camps").alias("t"), F.sum("expected_camps").alias("e"))
    per = {}
    for r in sums.collect():
        per.setdefault(r["tenant_id"], set()).add((r["t"], r["e"]))
    assert per and all(len(v) == 1 for v in per.values())


PEOPLE = ("tenant_id string, emp_id string, name string, designation string, abm_name string, rbm_name string, "
          "sm_name string, state string, city string, hq string, region_list string")


def people(spark, *rows):
    return spark.createDataFrame([("T", str(k), *row, "S", "C", "H", None) for k, row in enumerate(rows, 1)], PEOPLE)


def test_cascade_fills_managers_above_a_null_sales_manager(spark):
    """Ali leads M1 (3 camps) and M2 (1); their RBM "Rae" is not in the roster and no SM is named."""
    roster = people(spark, ("Ali", "ABM", "Ali", "Rae", None), ("M1", "MR", "Ali", "Rae", None), ("M2", "MR", "Ali", "Rae", None))
    camps = spark.createDataFrame([("T", "2", 3), ("T", "3", 1)], "tenant_id string, emp_id string, total_camps bigint")
    rows = wf.waterfall_cascade(roster, camps)
    assert lines(rows) == [("M1", "mr", 3, 0, 0), ("M2", "mr", 1, 0, 0), ("Ali", "abm", 4, 2, 200), ("Rae", "rbm", 4, 2, 200)]
    assert [r["name"] for r in rows.where("row_kind = 'filled'").collect()] == ["Rae"]


def test_area_leaf_fills_regional_and_sales_managers(spark):
    """Neither Rae, who leads Ali and Bea, nor Sam above them is in the roster."""
    roster = people(spark, ("Ali", "ABM", "Ali", "Rae", "Sam"), ("Bea", "ABM", "Bea", "Rae", "Sam"))
    camps = spark.createDataFrame([("T", "1", 3), ("T", "2", 2)], "tenant_id string, emp_id string, total_camps bigint")
    rows = wf.waterfall_area_leaf(roster, camps)
    assert [r[:4] for r in lines(rows)] == [("Ali", "abm", 3, 4), ("Bea", "abm", 2, 4), ("Rae", "rbm", 5, 8), ("Sam", "sm", 5, 8)]
    assert sorted(r["name"] for r in rows.where("row_kind = 'filled'").collect()) == ["Rae", "Sam"]


def test_path_waterfall_counts_each_leaf_once(spark):
    """M1 has a full path, M2 an absent ABM, M3 no RBM and M4 no manager at all; Zoe leads nobody."""
    roster = people(spark, ("Sam", "SM", "Sam", "Sam", "Sam"), ("Rae", "rbm", "Rae", "Rae", "Sam"), ("Ali", "ABM", "Ali", "Rae", "Sam"), ("Zoe", "ABM", "Zoe", "Rae", "Sam"),
                    ("M1", "MR", "Ali", "Rae", "Sam"), ("M2", "MR", "Gone", "Rae", "Sam"), ("M3", "MR", "Ali", " ", "Sam"), ("M4", "MR", None, None, None))
    camps = spark.createDataFrame([("T", str(k), k) for k in range(1, 9)], "tenant_id string, emp_id string, total_camps bigint")
    rows = wf.waterfall_by_path(roster, camps)
    assert [r[:4] for r in lines(rows)] == [
        ("M1", "mr", 5, 4), ("Ali", "abm", 5, 4), ("M2", "mr", 6, 4), ("Gone", "abm", 6, 4), ("Zoe", "abm", 0, 0), ("Rae", "rbm", 11, 8),
        ("M3", "mr", 7, 4), ("Ali", "abm", 7, 4), ("Vacant (Sam)", "rbm", 7, 4), ("Sam", "sm", 18, 12),
        ("M4", "mr", 8, 4), ("Vacant (Vacant (Vacant ()))", "abm", 8, 4), ("Vacant (Vacant ())", "rbm", 8, 4), ("Vacant ()", "sm", 8, 4)]
    assert {r["name"]: r["row_kind"] for r in rows.where("designation = 'abm'").collect()} == {
        "Ali": "real", "Gone": "filled", "Zoe": "real", "Vacant (Vacant (Vacant ()))": "vacant"}


@pytest.mark.parametrize("build, leaf", [(jobs.waterfall_cascade_by_path, "mr"), (jobs.waterfall_area_leaf_by_path, "abm")])
def test_levels_of_a_path_waterfall_add_up(spark, data_dir, build, leaf):
    rows = build(spark, os.path.join(data_dir, "sf0.01")).groupBy("tenant_id", "designation").agg(F.sum("total_camps"), F.sum("expected_camps")).collect()
    levels = {}
    for tenant, designation, camps, quota in rows:
        levels.setdefault(tenant, {})[designation] = (camps, quota)
    assert levels and all(set(found) >= {leaf, "rbm", "sm"} and len(set(found.values())) == 1 for found in levels.values())


def test_null_region_orphans_get_an_empty_vacancy_label(spark):
    roster = spark.createDataFrame(
        [("T", "1", "Sam", "SM", "Sam", "Sam", "Sam", "S", "C", "H", None),
         ("T", "2", "M1", "MR", "Nobody", None, "Sam", "S", "C", "H", None)],
        "tenant_id string, emp_id string, name string, designation string, abm_name string, rbm_name string, "
        "sm_name string, state string, city string, hq string, region_list string")
    camps = spark.createDataFrame([("T", "2", 3)], "tenant_id string, emp_id string, total_camps bigint")
    rows = lines(wf.waterfall_standard(roster, camps))
    assert rows == [("M1", "mr", 3, 4, 75), ("Vacant ()", "abm", 3, 4, 75), ("Sam", "sm", 3, 4, 75)]


def test_idle_tenant_keeps_its_roster(spark):
    # A made-up tenant with a two-person roster and no activity at all this month.
    body = ('{"1": {"mr_name": "Sam", "mr_designation": "SM", "abm_name": "Sam", "rbm_name": "Sam", "sm_name": "Sam"},'
            ' "2": {"mr_name": "M1", "mr_designation": "MR", "abm_name": "A", "rbm_name": "Sam", "sm_name": "Sam"}}')
    ts = dt.datetime(2026, 12, 1)
    inputs = Inputs(
        spark.createDataFrame([("T", "n", "active", ts)], schemas.ACCOUNTS),
        spark.createDataFrame([("T", "Tenant", "r.json", None)], schemas.TENANT_CONFIG),
        spark.createDataFrame([("r.json", len(body), ts, "application/json", body)], schemas.BUCKET_OBJECTS),
        spark.createDataFrame([], schemas.USER_TESTS), spark.createDataFrame([], schemas.RX_ENTRIES))
    j = Job(spark, inputs, dt.date(2026, 12, 15))
    report = facts.employee_doctor_report(j.roster, facts.doctor_metrics(j.inputs, j.config, j.as_of)).collect()
    assert sorted((r["emp_id"], r["total_camps"], len(r["doctors"])) for r in report) == [("1", None, 0), ("2", None, 0)]
    camps = spark.createDataFrame([], "tenant_id string, emp_id string, total_camps bigint")
    rows = lines(wf.waterfall_standard(j.roster, camps))
    assert ("M1", "mr", 0, 4, 0) in rows and ("Sam", "sm", 0, 4, 0) in rows


@pytest.mark.parametrize("build", [wf.waterfall_standard, wf.waterfall_cascade, wf.waterfall_area_leaf,
                                   wf.waterfall_reconciled])
def test_order_and_partitions_do_not_matter(team, build):
    roster, camps = team
    base = sorted(tuple(r) for r in build(roster, camps).collect())
    shuffled = roster.orderBy(F.rand(7)).repartition(5)
    assert sorted(tuple(r) for r in build(shuffled, camps.repartition(3)).collect()) == base


def test_tenants_do_not_affect_each_other(team):
    roster, camps = team
    other = roster.withColumn("tenant_id", F.lit("U")).withColumn(
        "rbm_name", F.when(F.col("designation") == "MR", F.lit("Rae")).otherwise(F.col("rbm_name")))
    other_camps = camps.withColumn("tenant_id", F.lit("U")).withColumn("total_camps", F.col("total_camps") * 3)
    alone = sorted(tuple(r) for r in wf.waterfall_standard(roster, camps).collect())
    together = wf.waterfall_standard(roster.unionByName(other), camps.unionByName(other_camps))
    assert sorted(tuple(r) for r in together.where(F.col("tenant_id") == "T").collect()) == alone
