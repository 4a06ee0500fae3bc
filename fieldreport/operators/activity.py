"""Activity views over the month's facts: per doctor, per day, per brand, per employee."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport.functions.measures import roll_role
from fieldreport.functions.text import json_members, packed_left, packed_right
from fieldreport.functions.window import between_days, camp_month, day_start, month_to_date
from fieldreport.operators import facts
from fieldreport.operators.hierarchy import with_percent
from fieldreport.session import materialize
from fieldreport.sources.tables import Inputs


def doctor_coverage(tests: DataFrame) -> DataFrame:
    """Representatives, camp days, tests, organisations and name spellings per doctor.

    Rows lie within one month. Camp days are an OR of day masks; representatives,
    organisations and spellings of one doctor are short sets deduplicated map-side; the
    test id is the one distinct aggregate.
    """
    return (tests.where(F.col("doctor_id").isNotNull())
            .groupBy("tenant_id", "doctor_id")
            .agg(F.size(F.collect_set("emp_id")).cast("bigint").alias("reps"),
                 F.bit_count(F.bit_or(facts.camp_day_mask(F.col("camp_ts")))).cast("bigint").alias("camp_days"),
                 F.count_distinct("test_id").alias("tests"),
                 F.size(F.collect_set("org_id")).cast("bigint").alias("organisations"),
                 F.size(F.collect_set("doctor_name")).cast("bigint").alias("name_variants")))


def daily_camp_series(tests: DataFrame) -> DataFrame:
    """Tests, camps and active representatives per tenant and camp day."""
    camp = F.struct("emp_id", "doctor_id", "doctor_name", "org_id")
    return (tests.groupBy("tenant_id", F.to_date("camp_ts").alias("camp_date"))
            .agg(F.count_distinct("test_id").alias("tests"),
                 F.count_distinct(camp).alias("camps"),
                 F.count_distinct("emp_id").alias("active_reps")))


def prescription_members(rx: DataFrame) -> DataFrame:
    """One row per member of each JSON-object prescriptions text: (…, brand_key, kind, value)."""
    return rx.select("*", F.inline(json_members(F.col("prescriptions")))).withColumnRenamed("name", "brand_key")


def brand_rx_totals(valid_rx: DataFrame, config: DataFrame) -> DataFrame:
    """Rows, prescriptions and strips per tenant and brand key found in the records."""
    rx = valid_rx.join(config.select("tenant_id"), "tenant_id", "left_semi")
    return (prescription_members(rx).where(F.col("kind") == "STRING")
            .groupBy("tenant_id", "brand_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(packed_left(F.col("value"))).cast("bigint").alias("total_rx"),
                 F.sum(packed_right(F.col("value"))).cast("bigint").alias("total_strips")))


def employee_activity(metrics: DataFrame) -> DataFrame:
    """Per employee: tests and camps summed over doctor rows."""
    return (metrics.groupBy("tenant_id", "emp_id")
            .agg(F.sum("total_tests").cast("bigint").alias("overall_total_tests"),
                 F.sum("doc_total_camps").cast("bigint").alias("overall_total_camps")))


def off_role_activity(roster: DataFrame, metrics: DataFrame, leaf: str = "mr") -> DataFrame:
    """Employees whose designation (lower-cased, untrimmed) is not the leaf role, with own activity.

    A null designation is not the leaf. Only employees with tests or camps are listed.
    """
    candidates = roster.where(~F.lower(F.col("designation")).eqNullSafe(leaf))
    return (candidates.join(employee_activity(metrics), ["tenant_id", "emp_id"], "left")
            .select("tenant_id", "emp_id", "name", "designation", "hq",
                    F.coalesce("overall_total_tests", F.lit(0)).cast("bigint").alias("overall_total_tests"),
                    F.coalesce("overall_total_camps", F.lit(0)).cast("bigint").alias("overall_total_camps"))
            .where((F.col("overall_total_tests") > 0) | (F.col("overall_total_camps") > 0)))


def mr_rows(roster: DataFrame) -> DataFrame:
    return roster.where(roll_role(F.col("designation")) == "mr")


def idle_employees(roster: DataFrame, tests: DataFrame) -> DataFrame:
    """MR-labelled roster employees without a valid test this month."""
    return (mr_rows(roster).join(tests.select("tenant_id", "emp_id").distinct(), ["tenant_id", "emp_id"], "left_anti")
            .select("tenant_id", "emp_id", "name", "designation", "abm_name", "rbm_name", "sm_name"))


def region_attainment(roster: DataFrame, groups: DataFrame, quota: int = 4) -> DataFrame:
    """Camp quota attainment per regional manager name, organisations never merged."""
    camps = groups.groupBy("tenant_id", "emp_id").agg(F.sum("camps").alias("_c"))
    return with_percent(
        mr_rows(roster).where(F.col("rbm_name").isNotNull())
        .join(camps, ["tenant_id", "emp_id"], "left")
        .groupBy("tenant_id", "rbm_name")
        .agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_camps"),
             (F.count(F.lit(1)) * quota).cast("bigint").alias("expected_camps")))


def monthly_attainment_history(inputs: Inputs, roster: DataFrame, from_month: dt.date, as_of: dt.date,
                               quota: int = 4) -> DataFrame:
    """Camps per MR-labelled employee and month from `from_month` to as_of's month.

    Earlier months count whole; as_of's month ends at as_of 00:00. One scan of the
    whole range; months without activity appear with zero camps.
    """
    first = from_month.replace(day=1)
    t = inputs.user_tests.where((F.col("status_code") == 200) & (F.col("is_deleted") == 0)
                                & between_days(F.col("camp_ts"), first, day_start(as_of)))
    t = facts.accounted(t, inputs.accounts)
    camps = (t.groupBy("tenant_id", "emp_id", camp_month(F.col("camp_ts")).alias("month"))
             .agg(F.count_distinct(F.struct("doctor_id", "doctor_name", "org_id",
                                            F.to_date("camp_ts").alias("d"))).alias("_c")))
    months = F.sequence(F.lit(first), F.lit(as_of.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    grid = mr_rows(roster).select("tenant_id", "emp_id", F.explode(months).alias("month"))
    return with_percent(
        grid.join(camps, ["tenant_id", "emp_id", "month"], "left")
        .select("tenant_id", "emp_id", "month", F.coalesce("_c", F.lit(0)).cast("bigint").alias("total_camps"),
                F.lit(quota).cast("bigint").alias("expected_camps"))).withColumnRenamed("total_camps", "camps")


def qualifying_rows(df: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows of accounted tenants with camp time in the month-to-date window, any status."""
    return facts.accounted(df.where(month_to_date(F.col("camp_ts"), as_of)), accounts)


def fact_day_counts(tests: DataFrame, rx: DataFrame) -> DataFrame:
    """Rows of each fact table per tenant and camp day; either count may be 0."""
    day = F.to_date("camp_ts").alias("camp_date")
    t = tests.groupBy("tenant_id", day).agg(F.count(F.lit(1)).alias("test_rows"))
    r = rx.groupBy("tenant_id", day).agg(F.count(F.lit(1)).alias("rx_rows"))
    return (t.withColumn("rx_rows", F.lit(0).cast("bigint"))
            .unionByName(r.withColumn("test_rows", F.lit(0).cast("bigint")))
            .groupBy("tenant_id", "camp_date")
            .agg(F.sum("test_rows").cast("bigint").alias("test_rows"),
                 F.sum("rx_rows").cast("bigint").alias("rx_rows")))


def doctor_retention(counted: DataFrame) -> DataFrame:
    """How many doctors of each tenant's monthly cohorts are tested again in the months after.

    A doctor belongs to the month of its first test. The tests shrink to one row per doctor, with its
    months, and then to one per cohort and month; only that small table is read twice.
    """
    month = camp_month(F.col("camp_ts"))
    doctors = (counted.where(F.col("doctor_id").isNotNull()).groupBy("tenant_id", "doctor_id")
               .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months")))
    since = F.months_between("month", "cohort_month").cast("int")
    returns = materialize(doctors.select("tenant_id", "cohort_month", F.explode("months").alias("month"))
                          .groupBy("tenant_id", "cohort_month", since.alias("months_since"), "month")
                          .agg(F.count(F.lit(1)).alias("retained")))
    latest = F.lit(returns.agg(F.max("month")).first()[0]).cast("date")
    later = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    cohorts = returns.where(F.col("months_since") == 0).select(
        "tenant_id", "cohort_month", F.explode(later).alias("months_since"), F.col("retained").alias("doctors"))
    return (cohorts.join(returns.drop("month"), ["tenant_id", "cohort_month", "months_since"], "left")
            .select("tenant_id", "cohort_month", "months_since", "doctors", F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained")))


def misfiled_activity(tests: DataFrame, keys: DataFrame, roster: DataFrame) -> DataFrame:
    """Tests and camps of employees before and after adding those filed under their id without its leading zeros.

    `keys` holds every (tenant_id, emp_id) of the roster documents. An unknown id belongs to an
    employee if it equals the id of exactly one, leading zeros aside.
    """
    bare = F.regexp_replace("emp_id", "^0+", "").alias("bare")
    owners = (roster.groupBy("tenant_id", bare).agg(F.min("emp_id").alias("owner"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") == 1).drop("n"))
    unknown = tests.select("tenant_id", "emp_id").distinct().join(keys, ["tenant_id", "emp_id"], "left_anti")
    filed = (unknown.select("tenant_id", "emp_id", bare).join(owners, ["tenant_id", "bare"])
             .select("tenant_id", "owner", F.explode(F.array("emp_id", "owner")).alias("emp_id")).distinct())
    camp = F.struct("doctor_id", "doctor_name", "org_id", F.to_date("camp_ts").alias("day"))
    own = F.col("emp_id") == F.col("owner")
    return (tests.join(filed, ["tenant_id", "emp_id"]).groupBy("tenant_id", "owner")
            .agg(F.count_distinct(F.when(own, F.col("test_id"))).alias("tests"), F.count_distinct(F.when(own, camp)).alias("camps"),
                 F.count_distinct("test_id").alias("corrected_tests"), F.count_distinct(camp).alias("corrected_camps"))
            .withColumnRenamed("owner", "emp_id"))
