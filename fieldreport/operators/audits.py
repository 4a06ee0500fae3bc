"""Data-quality audits: what the reports drop, merge or cannot read, listed for review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreport import schemas
from fieldreport.functions.measures import MANAGER_ROLES
from fieldreport.functions.text import json_members, strip_space
from fieldreport.functions.window import camp_month, ts_literal
from fieldreport.operators import facts
from fieldreport.operators.activity import prescription_members
from fieldreport.sources import roster as rs
from fieldreport.sources.tables import Inputs


def _issue(df: DataFrame, name: str) -> DataFrame:
    return df.select("tenant_id", F.lit(name).alias("issue"))


def config_validation(config: DataFrame, inputs: Inputs) -> DataFrame:
    """One row per tenant and configuration problem, so one bad tenant never stops a run."""
    accounts = inputs.accounts.select(F.col("account_id").alias("tenant_id"))
    objects = inputs.bucket_objects.select(F.col("path").alias("roster_path"), "body")
    found = config.join(objects, "roster_path", "inner")
    tested = inputs.user_tests.select("tenant_id").where(F.col("tenant_id").isNotNull()).distinct()
    return (_issue(config.join(accounts, "tenant_id", "left_anti"), "no_account")
            .unionByName(_issue(config.join(objects, "roster_path", "left_anti"), "no_roster"))
            .unionByName(_issue(found.where(~rs.is_roster_document(F.col("body"))), "bad_roster"))
            .unionByName(_issue(config.where(F.col("rx_key").isNull()), "no_rx_key"))
            .unionByName(_issue(accounts.join(tested, "tenant_id", "left_semi")
                                .join(config.select("tenant_id"), "tenant_id", "left_anti"), "not_configured"))
            .distinct())


def loaded_documents(config: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Roster documents of configured tenants that parse as an object of objects."""
    return rs.roster_documents(config, bucket_objects).where(rs.is_roster_document(F.col("body")))


def training_keys(config: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """(tenant_id, emp_id) of keys whose final roster entry is named exactly Training."""
    return (rs.roster_rows(rs.roster_documents(config, bucket_objects))
            .where(F.col("name") == rs.TRAINING).select("tenant_id", "emp_id"))


QUALITY_CHECKS = ["duplicate_keys", "training_rows", "no_designation", "unknown_designation",
                  "blank_name", "missing_manager"]


def roster_quality(config: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Counts of roster problems that change report results, zero counts included."""
    docs = loaded_documents(config, bucket_objects)
    entries = rs.document_entries(docs)
    dup = (entries.groupBy("tenant_id", "emp_id").count().where(F.col("count") > 1)
           .groupBy("tenant_id").agg(F.count(F.lit(1)).alias("duplicate_keys")))
    rows = rs.entry_columns(rs.latest_entries(entries))
    training = (rows.where(F.col("name") == rs.TRAINING).groupBy("tenant_id")
                .agg(F.count(F.lit(1)).alias("training_rows")))
    kept = rs.without_training(rows)
    role = F.lower(F.col("designation"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    rest = kept.groupBy("tenant_id").agg(
        count_if(F.col("designation").isNull()).alias("no_designation"),
        count_if(F.col("designation").isNotNull() & ~role.isin("mr", *MANAGER_ROLES)).alias("unknown_designation"),
        count_if(blank("name")).alias("blank_name"),
        count_if(blank("abm_name") | blank("rbm_name") | blank("sm_name")).alias("missing_manager"))
    wide = (docs.select("tenant_id").distinct()
            .join(dup, "tenant_id", "left").join(training, "tenant_id", "left").join(rest, "tenant_id", "left"))
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"),
                                         F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("issue_count"))
                                for c in QUALITY_CHECKS]))
    return wide.select("tenant_id", stack.alias("q")).select("tenant_id", "q.check_name", "q.issue_count")


def rx_parse_failures(inputs: Inputs, config: DataFrame, as_of: dt.date) -> DataFrame:
    """Valid prescription rows of keyed tenants whose configured brand value cannot be read."""
    rx = facts.valid_rx(inputs, as_of).join(facts.keyed_tenants(config), "tenant_id", "inner")
    parsed = facts.parse_prescriptions(rx)
    bad_json = json_members(F.col("prescriptions")).isNull()
    bad_value = F.col("rx_value").isNotNull() & (F.col("rx_count").isNull() | F.col("strip_count").isNull())
    reason = F.when(bad_json, "bad_json").when(bad_value, "bad_value")
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("rx_id", "tenant_id", "reason", "prescriptions"))


def unknown_employee_tests(tests: DataFrame, config: DataFrame, roster: DataFrame,
                           bucket_objects: DataFrame) -> DataFrame:
    """Valid tests of configured tenants whose emp_id is not a roster key, by reason."""
    mine = tests.join(config.select("tenant_id"), "tenant_id", "left_semi")
    unknown = mine.join(roster.select("tenant_id", "emp_id"), ["tenant_id", "emp_id"], "left_anti")
    trained = training_keys(config, bucket_objects).withColumn("_training", F.lit(True))
    reason = (F.when(F.col("emp_id").isNull(), "null_emp")
              .when(F.col("_training"), "training").otherwise("unknown"))
    return (unknown.join(trained, ["tenant_id", "emp_id"], "left")
            .groupBy("tenant_id", "emp_id", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("test_rows"), F.count_distinct("test_id").alias("tests")))


def orphan_rx(parsed: DataFrame, tests: DataFrame) -> DataFrame:
    """Readable prescriptions at organisations with no valid test of the tenant this month."""
    # Each organisation once: a hot one would otherwise bring all its tests to one task.
    tested = tests.select("tenant_id", "org_id").where(F.col("org_id").isNotNull()).distinct()
    readable = parsed.where(F.col("rx_count").isNotNull() | F.col("strip_count").isNotNull())
    return (readable.join(tested, ["tenant_id", "org_id"], "left_anti")
            .groupBy("tenant_id", "org_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("rx_count").cast("bigint").alias("total_rx"),
                 F.sum("strip_count").cast("bigint").alias("total_strips")))


def duplicate_test_records(user_tests: DataFrame) -> DataFrame:
    """Test ids on two or more rows: copies, distinct rows, statuses and tenants.

    Most ids occur once. Counts per hash of an id leave them out before whole rows are held in
    memory. Exact copies collapse next (nulls equal), so the last aggregation counts distinct rows
    without a distinct aggregate.
    """
    cols = [f.name for f in schemas.USER_TESTS.fields]
    hashed = user_tests.withColumn("_hash", F.xxhash64("test_id"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_hash")
    # The repeated ids are the smaller side; a hash join spares sorting the tests.
    several = hashed.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    rows = several.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy("test_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.sort_array(F.collect_set("status_code")).alias("status_codes"),
                 F.count_distinct("tenant_id").alias("tenants"))
            .where(F.col("rows") >= 2))


def normalized_name(c):
    return F.regexp_replace(strip_space(F.lower(c)), r"\s+", " ")


def doctor_name_variants(user_tests: DataFrame) -> DataFrame:
    """Doctors recorded under two or more exact name spellings in a tenant."""
    names = (user_tests.where(F.col("tenant_id").isNotNull() & F.col("doctor_id").isNotNull()
                              & F.col("doctor_name").isNotNull())
             .select("tenant_id", "doctor_id", "doctor_name").distinct())
    return (names.groupBy("tenant_id", "doctor_id")
            .agg(F.sort_array(F.collect_list("doctor_name")).alias("names"),
                 F.count(F.lit(1)).alias("variants"),
                 F.count_distinct(normalized_name(F.col("doctor_name"))).alias("normalized_variants"))
            .where(F.col("variants") >= 2))


def shared_org_fanout(groups: DataFrame, parsed: DataFrame, config: DataFrame) -> DataFrame:
    """Organisations whose prescriptions are credited in full to two or more test groups."""
    keyed = groups.join(facts.keyed_tenants(config).select("tenant_id"), "tenant_id", "left_semi")
    per_org = (keyed.where(F.col("org_id").isNotNull()).groupBy("tenant_id", "org_id")
               .agg(F.count(F.lit(1)).alias("groups")))
    rx = facts.org_rx_totals(parsed)
    return (per_org.join(rx, ["tenant_id", "org_id"], "left")
            .select("tenant_id", "org_id", "groups",
                    F.coalesce("org_rx", F.lit(0)).cast("bigint").alias("org_rx"),
                    F.coalesce("org_strips", F.lit(0)).cast("bigint").alias("org_strips"))
            .where((F.col("groups") >= 2) & ((F.col("org_rx") > 0) | (F.col("org_strips") > 0)))
            .withColumn("credited_rx", (F.col("groups") * F.col("org_rx")).cast("bigint")))


SNAPSHOT = r"^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"
COMPARED = ["name", "designation", "abm_name", "rbm_name", "sm_name", "state", "city", "hq"]


def latest_snapshots(config: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """(tenant_id, body) of each tenant's latest dated roster snapshot that parses."""
    snaps = (bucket_objects.where(F.col("path").rlike(SNAPSHOT) & rs.is_roster_document(F.col("body")))
             .select(F.concat(F.regexp_extract("path", SNAPSHOT, 1), F.lit(".json")).alias("roster_path"),
                     F.regexp_extract("path", SNAPSHOT, 2).alias("snap_date"), "body"))
    return (config.select("tenant_id", "roster_path").join(snaps, "roster_path", "inner")
            .groupBy("tenant_id").agg(F.max_by("body", "snap_date").alias("body")))


def roster_changes(config: DataFrame, bucket_objects: DataFrame, roster: DataFrame) -> DataFrame:
    """Employees added, removed or changed since the tenant's latest dated snapshot.

    Only tenants whose current roster loads and that have a snapshot give rows;
    attributes compare with null equal to null.
    """
    latest = latest_snapshots(config, bucket_objects)
    snapshot = rs.without_training(rs.roster_rows(latest))
    loaded = loaded_documents(config, bucket_objects).select("tenant_id")
    cur = roster.select("tenant_id", "emp_id", F.struct(*COMPARED).alias("cur"))
    old = snapshot.select("tenant_id", "emp_id", F.struct(*COMPARED).alias("old"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("cur").isNull(), "removed")
              .when(~F.col("cur").eqNullSafe(F.col("old")), "changed"))
    return (cur.join(old, ["tenant_id", "emp_id"], "full_outer")
            .join(latest.select("tenant_id"), "tenant_id", "left_semi")
            .join(loaded, "tenant_id", "left_semi")
            .select("tenant_id", "emp_id", change.alias("change")).where(F.col("change").isNotNull()))


def rx_key_variants(inputs: Inputs, config: DataFrame, as_of: dt.date) -> DataFrame:
    """Members that differ from the brand key only by case or blanks, in rows missing the exact key."""
    rx = facts.valid_rx(inputs, as_of).join(facts.keyed_tenants(config), "tenant_id", "inner")
    missing = rx.where(~F.exists(json_members(F.col("prescriptions")), lambda m: m["name"] == F.col("rx_key")))
    return (prescription_members(missing)
            .where(F.lower(strip_space(F.col("brand_key"))) == F.lower(F.col("rx_key")))
            .groupBy("tenant_id", F.col("brand_key").alias("member_name"))
            .agg(F.count(F.lit(1)).alias("rows")))


def delay_hours(later: str, earlier: str):
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})") / F.lit(3.6e9)


def late_arrival_audit(counted: DataFrame) -> DataFrame:
    """Per tenant and camp month: rows, rows that arrived after the month closed, worst delay."""
    month = camp_month(F.col("camp_ts"))
    close = F.to_timestamp_ntz(F.add_months(month, 1).cast("string"))
    return (counted.withColumn("month", month)
            .groupBy("tenant_id", "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("created_ts") >= close, 1).otherwise(0)).cast("bigint").alias("after_close_rows"),
                 F.max(delay_hours("created_ts", "camp_ts")).alias("max_delay_hours")))


def report_refresh_scope(inputs: Inputs, last_run: dt.datetime) -> DataFrame:
    """Tenant months with rows that arrived after the last run, by fact table."""
    def new_rows(df: DataFrame, name: str) -> DataFrame:
        return (df.where((F.col("created_ts") > ts_literal(last_run)) & F.col("tenant_id").isNotNull()
                         & F.col("camp_ts").isNotNull())
                .groupBy("tenant_id", camp_month(F.col("camp_ts")).alias("month"))
                .agg(F.count(F.lit(1)).alias(name)))
    t = new_rows(inputs.user_tests, "new_test_rows").withColumn("new_rx_rows", F.lit(0).cast("bigint"))
    r = new_rows(inputs.rx_entries, "new_rx_rows").withColumn("new_test_rows", F.lit(0).cast("bigint"))
    return (t.unionByName(r).groupBy("tenant_id", "month")
            .agg(F.sum("new_test_rows").cast("bigint").alias("new_test_rows"),
                 F.sum("new_rx_rows").cast("bigint").alias("new_rx_rows")))
