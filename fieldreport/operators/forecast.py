"""Camp shortfall forecast: which MR-labelled employees will end the month below quota.

The model is an empirical conditional rate learned with one aggregation: for earlier
complete months, each employee's camps up to the same day of the month (the feature,
bucketed at the quota) and whether the month ended below quota (the label). The
predicted probability of a shortfall for a bucket is the smoothed share of shortfalls
in that bucket, per tenant when the tenant has history there, else across tenants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldreport.functions.window import between_days, camp_month, day_start
from fieldreport.operators import facts
from fieldreport.operators.activity import mr_rows
from fieldreport.session import materialize
from fieldreport.sources.tables import Inputs


def _add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + day.month - 1 + months
    return dt.date(total // 12, total % 12 + 1, 1)


def _camp_key() -> Column:
    return F.struct("doctor_id", "doctor_name", "org_id", F.to_date("camp_ts").alias("d"))


def monthly_progress(inputs: Inputs, first: dt.date, last: dt.datetime, cutoff_day: int) -> DataFrame:
    """Per employee and month: camps up to `cutoff_day` 00:00 of that month, and all camps."""
    t = inputs.user_tests.where((F.col("status_code") == 200) & (F.col("is_deleted") == 0)
                                & between_days(F.col("camp_ts"), first, last))
    t = facts.accounted(t, inputs.accounts)
    month = camp_month(F.col("camp_ts"))
    cutoff = F.to_timestamp_ntz(F.date_add(month, cutoff_day - 1).cast("string"))
    return (t.withColumn("month", month)
            .groupBy("tenant_id", "emp_id", "month")
            .agg(F.count_distinct(F.when(F.col("camp_ts") <= cutoff, _camp_key())).alias("camps_to_date"),
                 F.count_distinct(_camp_key()).alias("camps_final")))


def camp_shortfall_forecast(inputs: Inputs, roster: DataFrame, as_of: dt.date, quota: int = 4,
                            train_months: int = 3) -> DataFrame:
    """Shortfall probability for every MR-labelled employee as of `as_of`.

    Training uses the `train_months` complete months before as_of's month, with the
    same cutoff day; every MR-labelled roster employee counts in every training month,
    idle months included.
    """
    this_month = as_of.replace(day=1)
    first = _add_months(this_month, -train_months)
    progress = monthly_progress(inputs, first, day_start(as_of), as_of.day)
    people = mr_rows(roster).select("tenant_id", "emp_id")
    months = F.sequence(F.lit(first), F.lit(this_month), F.expr("INTERVAL 1 MONTH"))
    # Employee months, read three times below.
    grid = materialize(people.select("tenant_id", "emp_id", F.explode(months).alias("month"))
            .join(progress, ["tenant_id", "emp_id", "month"], "left")
            .select("tenant_id", "emp_id", "month",
                    F.coalesce("camps_to_date", F.lit(0)).alias("camps_to_date"),
                    F.coalesce("camps_final", F.lit(0)).alias("camps_final"))
            .withColumn("bucket", F.least(F.col("camps_to_date"), F.lit(quota))))
    history = grid.where(F.col("month") < F.lit(this_month))
    short = (F.col("camps_final") < quota).cast("int")
    per_tenant = history.groupBy("tenant_id", "bucket").agg(F.sum(short).alias("_s"), F.count(F.lit(1)).alias("_n"))
    overall = history.groupBy("bucket").agg(F.sum(short).alias("_gs"), F.count(F.lit(1)).alias("_gn"))
    current = grid.where(F.col("month") == F.lit(this_month))
    rate = (F.coalesce("_s", "_gs", F.lit(0)) + 1) / (F.coalesce("_n", "_gn", F.lit(0)) + 2)
    scored = (current.join(per_tenant, ["tenant_id", "bucket"], "left").join(overall, "bucket", "left")
              .withColumn("shortfall_probability", F.when(F.col("bucket") >= quota, F.lit(0.0))
                          .otherwise(rate).cast("double")))
    return scored.select("tenant_id", "emp_id", "month", "camps_to_date",
                         F.lit(quota).cast("bigint").alias("expected_camps"), "shortfall_probability",
                         (F.col("shortfall_probability") >= 0.5).alias("predicted_shortfall"))
