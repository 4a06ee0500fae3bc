"""Month-to-date fact metrics: valid rows, parsed prescriptions, doctor and employee totals.

The fact tables are the only large inputs. Each function filters them with predicates
that reach the Parquet scan (window, status, deletion), semi-joins the tiny account
list, and aggregates before any join, so everything downstream is one row per
employee and doctor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldreport import schemas
from fieldreport.functions.text import json_member, packed_left, packed_right
from fieldreport.functions.window import month_to_date
from fieldreport.sources.tables import Inputs

TEST_GROUP = ["tenant_id", "emp_id", "doctor_id", "doctor_name", "org_id"]
METRIC_GROUP = ["tenant_id", "emp_id", "doctor_name", "doctor_id", "doc_total_camps", "total_tests"]


def accounted(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows whose tenant_id equals an account id exactly."""
    return facts.join(accounts.select(F.col("account_id").alias("tenant_id")), "tenant_id", "left_semi").select(facts.columns)


def counted_tests(inputs: Inputs) -> DataFrame:
    """Successful, undeleted tests of accounted tenants with a camp time, over all history."""
    t = inputs.user_tests.where((F.col("status_code") == 200) & (F.col("is_deleted") == 0)
                                & F.col("camp_ts").isNotNull())
    return accounted(t, inputs.accounts)


def valid_tests(inputs: Inputs, as_of: dt.date, whole_day: bool = False) -> DataFrame:
    """Month-to-date successful, undeleted tests of accounted tenants; repeated rows kept."""
    t = inputs.user_tests.where((F.col("status_code") == 200) & (F.col("is_deleted") == 0)
                                & month_to_date(F.col("camp_ts"), as_of, whole_day))
    return accounted(t, inputs.accounts)


def valid_rx(inputs: Inputs, as_of: dt.date, whole_day: bool = False) -> DataFrame:
    """Month-to-date undeleted prescription rows of accounted tenants (no status test)."""
    r = inputs.rx_entries.where((F.col("is_deleted") == 0)
                                & month_to_date(F.col("camp_ts"), as_of, whole_day))
    return accounted(r, inputs.accounts)


def parse_prescriptions(rx: DataFrame, key_col: str = "rx_key") -> DataFrame:
    """Adds rx_value, rx_count and strip_count read from the member named by `key_col`.

    The prescriptions text is parsed once into a map; a text that is not a JSON object
    gives null. The packed value "<rx>|<strips>" splits at its first pipe.
    """
    value = json_member(F.col("prescriptions"), F.col(key_col))
    return (rx.withColumn("rx_value", value)
            .withColumn("rx_count", packed_left(F.col("rx_value")))
            .withColumn("strip_count", packed_right(F.col("rx_value"))))


def keyed_tenants(config: DataFrame) -> DataFrame:
    """Configured tenants whose prescriptions are counted, with their brand key."""
    return config.where(F.col("rx_key").isNotNull()).select("tenant_id", "rx_key")


def rx_value_parse(inputs: Inputs, config: DataFrame, as_of: dt.date, whole_day: bool = False) -> DataFrame:
    """Valid prescription rows of keyed tenants with the configured brand's two counts."""
    rx = valid_rx(inputs, as_of, whole_day).join(keyed_tenants(config), "tenant_id", "inner")
    return parse_prescriptions(rx).select("rx_id", "tenant_id", "org_id", "camp_ts",
                                          "rx_value", "rx_count", "strip_count")


def camp_day_mask(ts: Column) -> Column:
    """One bit per day of the month: OR-ing these counts distinct camp days in one month."""
    return F.pow(F.lit(2), F.dayofmonth(ts)).cast("bigint")


def test_groups(tests: DataFrame) -> DataFrame:
    """Distinct tests, distinct camp days and rows per employee, doctor, doctor name and organisation.

    The rows must lie within one calendar month (a month-to-date window). Distinct days
    are then the set bits of an OR of day masks, which combines map-side like a sum, so
    the only distinct aggregate left is the test id and rows are not duplicated per
    distinct column before the shuffle.
    """
    return tests.groupBy(*TEST_GROUP).agg(
        F.count_distinct("test_id").alias("tests"),
        F.bit_count(F.bit_or(camp_day_mask(F.col("camp_ts")))).cast("bigint").alias("camps"),
        F.count(F.lit(1)).alias("rows"))


def test_summary(tests: DataFrame) -> DataFrame:
    """The groups of test_groups without their row counts."""
    return test_groups(tests).drop("rows")


def rx_summary(parsed: DataFrame) -> DataFrame:
    """Prescription and strip sums per tenant, organisation and recorded camp time."""
    return parsed.groupBy("tenant_id", "org_id", "camp_ts").agg(
        F.sum("rx_count").cast("bigint").alias("total_rx"),
        F.sum("strip_count").cast("bigint").alias("total_strips"))


def org_rx_totals(parsed: DataFrame) -> DataFrame:
    """Prescription and strip sums per tenant and non-null organisation.

    Summing to the organisation before the join is what the metrics need (every test
    group of an organisation takes its whole amount) and keeps the join many-to-one.
    """
    return (parsed.where(F.col("org_id").isNotNull())
            .groupBy("tenant_id", "org_id")
            .agg(F.sum("rx_count").cast("bigint").alias("org_rx"),
                 F.sum("strip_count").cast("bigint").alias("org_strips")))


def configured_groups(groups: DataFrame, config: DataFrame) -> DataFrame:
    """test_summary groups of configured tenants, with each tenant's brand key."""
    return groups.join(config.select("tenant_id", "rx_key"), "tenant_id", "inner")


def doctor_metrics(inputs: Inputs, config: DataFrame, as_of: dt.date, tested: DataFrame | None = None) -> DataFrame:
    """Camps, tests, prescriptions and strips per employee and doctor, month to date.

    For a tenant with a brand key, each test group takes the prescription totals of its
    organisation; groups of one doctor whose counts are equal then merge into one row
    (the grouping omits the organisation). Tenants without a key keep one row per group
    with zero prescriptions. `tested` takes the month's test groups where a run has them already.
    """
    groups = configured_groups(test_summary(valid_tests(inputs, as_of)) if tested is None else tested, config)
    org_rx = org_rx_totals(rx_value_parse(inputs, config, as_of))
    keyed = (groups.where(F.col("rx_key").isNotNull())
             .join(org_rx, ["tenant_id", "org_id"], "left")
             .withColumnRenamed("camps", "doc_total_camps")
             .withColumnRenamed("tests", "total_tests")
             .groupBy(*METRIC_GROUP)
             .agg(F.coalesce(F.sum("org_rx"), F.lit(0)).cast("bigint").alias("total_rx"),
                  F.coalesce(F.sum("org_strips"), F.lit(0)).cast("bigint").alias("total_strips")))
    plain = groups.where(F.col("rx_key").isNull()).select(
        "tenant_id", "emp_id", "doctor_name", "doctor_id",
        F.col("camps").alias("doc_total_camps"), F.col("tests").alias("total_tests"),
        F.lit(0).cast("bigint").alias("total_rx"), F.lit(0).cast("bigint").alias("total_strips"))
    return keyed.unionByName(plain)


def doctor_counts(tested: DataFrame, config: DataFrame) -> DataFrame:
    """The rows of doctor_metrics without their prescription columns, from tests alone.

    Whether a doctor's organisations merge depends only on the tenant having a brand
    key, not on prescription values, so camps and tests per employee (every hierarchy
    report) never scan or parse the prescription table.
    """
    groups = configured_groups(tested, config).select(
        "tenant_id", "emp_id", "doctor_name", "doctor_id", F.col("camps").alias("doc_total_camps"),
        F.col("tests").alias("total_tests"), "rx_key")
    merged = groups.where(F.col("rx_key").isNotNull()).drop("rx_key").distinct()
    return merged.unionByName(groups.where(F.col("rx_key").isNull()).drop("rx_key"))


def employee_camps(counts: DataFrame) -> DataFrame:
    """Month-to-date camps per employee: the sum over the employee's doctor rows."""
    return (counts.where(F.col("emp_id").isNotNull()).groupBy("tenant_id", "emp_id")
            .agg(F.sum("doc_total_camps").cast("bigint").alias("total_camps")))


def doctor_metrics_by_org(inputs: Inputs, config: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per employee, doctor and organisation, never merged, whole as_of day included."""
    groups = configured_groups(test_summary(valid_tests(inputs, as_of, whole_day=True)), config)
    org_rx = org_rx_totals(rx_value_parse(inputs, config, as_of, whole_day=True))
    joined = groups.join(org_rx, ["tenant_id", "org_id"], "left")
    keyed = F.col("rx_key").isNotNull()
    return joined.select(
        *TEST_GROUP, "tests", "camps",
        F.when(keyed, F.coalesce("org_rx", F.lit(0))).otherwise(0).cast("bigint").alias("total_rx"),
        F.when(keyed, F.coalesce("org_strips", F.lit(0))).otherwise(0).cast("bigint").alias("total_strips"))


def rx_credit_split(inputs: Inputs, config: DataFrame, as_of: dt.date) -> DataFrame:
    """Each camp day's prescriptions shared among the employees and doctors tested there.

    The shares follow the distinct tests of each pair at the organisation that day, so a tenant's
    credited and uncredited sums add up to its prescriptions. Exact repeats of a row count once.
    Both sides shrink to one row per organisation and day, or per pair there, before they meet.
    """
    camp = ["tenant_id", "org_id", F.to_date("camp_ts").alias("day")]
    place = ["tenant_id", "org_id", "day"]
    parsed = rx_value_parse(inputs.replace(rx_entries=inputs.rx_entries.distinct()), config, as_of)
    given = (parsed.where(F.col("rx_count").isNotNull() | F.col("strip_count").isNotNull())
             .groupBy(*camp).agg(F.sum(F.coalesce("rx_count", F.lit(0))).alias("rx"),
                                 F.sum(F.coalesce("strip_count", F.lit(0))).alias("strips")))
    pairs = (valid_tests(inputs, as_of).where(F.col("org_id").isNotNull())
             .groupBy(*camp, "emp_id", "doctor_id").agg(F.count_distinct("test_id").alias("tests")))
    given = given.join(pairs.groupBy(*place).agg(F.sum("tests").alias("all_tests")), place, "left")
    share = F.col("tests") / F.col("all_tests")
    credited = (given.where(F.col("all_tests").isNotNull()).join(pairs, place)
                .groupBy("tenant_id", F.lit(True).alias("credited"), "emp_id", "doctor_id")
                .agg(F.sum(F.col("rx") * share).alias("total_rx"), F.sum(F.col("strips") * share).alias("total_strips")))
    nobody = F.lit(None).cast("string")
    lost = (given.where(F.col("all_tests").isNull())
            .groupBy("tenant_id", F.lit(False).alias("credited"), nobody.alias("emp_id"), nobody.alias("doctor_id"))
            .agg(F.sum("rx").cast("double").alias("total_rx"), F.sum("strips").cast("double").alias("total_strips")))
    return credited.unionByName(lost)


def employee_totals(metrics: DataFrame) -> DataFrame:
    """Sums of an employee's doctor rows; two doctors seen on one day are two camps."""
    return (metrics.where(F.col("emp_id").isNotNull())
            .groupBy("tenant_id", "emp_id")
            .agg(F.sum("doc_total_camps").cast("bigint").alias("total_camps"),
                 F.sum("total_tests").cast("bigint").alias("total_tests"),
                 F.sum("total_rx").cast("bigint").alias("total_rx"),
                 F.sum("total_strips").cast("bigint").alias("total_strips")))


def doctor_slots(metrics: DataFrame) -> DataFrame:
    """Per employee, the ordered list of doctor metrics and the sum of their camps.

    The list is sorted by doctor id, name, camps, tests, prescriptions and strips,
    ascending with nulls first; its struct then takes the report's field order.
    """
    order_key = F.struct("doctor_id", "doctor_name", "doc_total_camps", "total_tests",
                         "total_rx", "total_strips")
    slots = F.sort_array(F.collect_list(order_key))
    reorder = F.transform(slots, lambda s: F.struct(
        s["doctor_name"].alias("doctor_name"), s["doctor_id"].alias("doctor_id"),
        s["doc_total_camps"].alias("doc_total_camps"), s["total_tests"].alias("total_tests"),
        s["total_rx"].alias("total_rx"), s["total_strips"].alias("total_strips")))
    return (metrics.where(F.col("emp_id").isNotNull())
            .groupBy("tenant_id", "emp_id")
            .agg(reorder.alias("doctors"),
                 F.sum("doc_total_camps").cast("bigint").alias("total_camps")))


REPORT_COLUMNS = ["tenant_id", "emp_id", "name", "designation", "abm_name", "rbm_name",
                  "sm_name", "state", "city", "hq", "total_camps", "doctors"]


def employee_doctor_report(roster: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every roster employee with month-to-date total camps and per-doctor metrics.

    Idle employees keep their row with a null total and an empty list; metrics of ids
    that are not in the roster are not shown.
    """
    empty = F.array().cast(T.ArrayType(schemas.DOCTOR_SLOT))
    return (roster.join(doctor_slots(metrics), ["tenant_id", "emp_id"], "left")
            .withColumn("doctors", F.coalesce(F.col("doctors"), empty))
            .select(*REPORT_COLUMNS))


def report_totals(roster: DataFrame, counts: DataFrame) -> DataFrame:
    """The base report without its doctor list: every roster employee with total camps."""
    return (roster.join(employee_camps(counts), ["tenant_id", "emp_id"], "left")
            .select(*[c for c in REPORT_COLUMNS if c != "doctors"]))


# Spreadsheet headers of the wide base report: the employee key, the total, and per
# doctor slot i the six measures, in this order.
WIDE_KEY = "empId"
WIDE_TOTAL = "Total Camps"
SLOT_FIELDS = [("doctor_name", "Doctor"), ("doctor_id", "Doctor ID"), ("doc_total_camps", "Doc Total Camps"),
               ("total_tests", "Total Tests"), ("total_rx", "Total Rx"), ("total_strips", "Total Strips")]


def slot_count(report: DataFrame) -> int:
    """The longest doctor list of the report: one small aggregate, the only value the driver needs."""
    value = report.agg(F.max(F.size("doctors"))).first()[0]
    return int(value or 0)


def wide_report(report: DataFrame, slots: int) -> DataFrame:
    """The base report with one column group per doctor slot, in slot order, for spreadsheets.

    Slot i holds the i-th entry of the ordered doctor list; employees with fewer
    doctors have nulls there. The schema is fixed by `slots`, so no pivot job runs. An employee
    with more doctors than slots is an error, since no doctor may be left out.
    """
    surplus = F.raise_error(F.format_string("employee %s has %d doctors for %d slots", "emp_id", F.size("doctors"), F.lit(slots)))
    report = report.withColumn("emp_id", F.when(F.size("doctors") > slots, surplus.cast("string")).otherwise(F.col("emp_id")))
    roster_cols = [c for c in REPORT_COLUMNS if c not in ("emp_id", "total_camps", "doctors")]
    cols = [F.col("emp_id").alias(WIDE_KEY), *roster_cols, F.col("total_camps").alias(WIDE_TOTAL)]
    for i in range(1, slots + 1):
        slot = F.try_element_at(F.col("doctors"), F.lit(i))
        cols += [slot[field].alias(f"{label} {i}") for field, label in SLOT_FIELDS]
    return report.select(*cols)
