"""The monthly run: every report of every configured tenant in one distributed job.

There is no loop over tenants. Every report is one DataFrame for all tenants, written under
`<output>/<report>/month=<first day>/tenant_id=<id>/run=<run>`. When all reports of a run are
written, the run is entered in `<output>/published` for each of its tenants, and `published`
reads the latest entered run of each tenant month. So a rerun replaces a tenant's month whole, even
where a report has no rows any more, and a run stopped midway leaves the earlier output in place.

The employee-level metrics that all reports share are checkpointed once to the
cluster's checkpoint folder: lineage is cut and lost executors do not force the fact
aggregation to run again.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldreport.operators import activity, audits, facts, labels, waterfall as wf
from fieldreport.operators import hierarchy as h
from fieldreport.plans.context import Job
from fieldreport.presets import PRESETS, Preset
from fieldreport.functions.measures import roll_role, row_bold, row_fill
from fieldreport.session import checkpoint_dir, materialize, output_dir, run_id, side_by_side

MANIFEST_COLUMNS = ["tenant_id", "tenant_name", "employees", "active_employees", "total_camps",
                    "total_tests", "has_rx"]


class Publication:
    """The reports that one run writes for a month, readable once `finish` has entered them."""

    def __init__(self, spark: SparkSession, month: dt.date):
        self.out, self.month, self.reports = output_dir(spark), month, []
        self.run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{run_id()}"

    def write(self, df: DataFrame, report: str, sort: list[str], by: list[str] | None = None, small: bool = False) -> None:
        """Write a report per tenant, and per value of the columns `by`; large tenants are split over tasks.

        `small` says that there are many folders of few rows each. Making files and folders takes most of the time
        then, so the folders are dealt out whole over all cores, however few bytes they hold. Those of one tenant
        stay together: their common parent folders are made once and put in place whole.
        """
        folders = ["month", "tenant_id", "run", *(by or [])]
        out = df.withColumns({"month": F.lit(self.month), "run": F.lit(self.run)})
        cores = df.sparkSession.sparkContext.defaultParallelism
        out = out.repartitionByRange(4 * cores, "tenant_id", *(by or [])) if small else out.hint("rebalance", "tenant_id")
        # Tasks put their files in place themselves, as nobody reads them before `finish`. Small folders are moved
        # at the end instead, a tenant's at once, which saves making each of them a second time.
        writer = out.sortWithinPartitions(*folders, *sort).write.option("mapreduce.fileoutputcommitter.algorithm.version", "1" if small else "2")
        writer.mode("append").partitionBy(*folders).parquet(f"{self.out}/{report}")
        self.reports.append(report)

    def finish(self, tenants: DataFrame) -> None:
        """Let the written reports replace the earlier ones of these tenants."""
        entries = tenants.select("tenant_id", F.explode(F.array(*map(F.lit, self.reports))).alias("report"), F.lit(self.month).alias("month"), F.lit(self.run).alias("run"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.out}/published")


def published(spark: SparkSession, report: str) -> DataFrame:
    """A written report: for each tenant and month the rows of its latest finished run."""
    out = output_dir(spark)
    runs = spark.read.parquet(f"{out}/published").where(F.col("report") == report).groupBy("month", "tenant_id").agg(F.max("run").alias("run"))
    # Ids and labels made of digits stay text.
    found = spark.read.parquet(f"{out}/{report}").schema
    schema = StructType([StructField(f.name, StringType() if f.name in ("tenant_id", "label", "run") else f.dataType) for f in found])
    return spark.read.schema(schema).parquet(f"{out}/{report}").join(runs, ["month", "tenant_id", "run"], "left_semi").drop("run")


class MonthRun:
    """Shared, checkpointed intermediates of one tenant month run."""

    def __init__(self, job: Job):
        self.job = job
        checkpoint_dir(job.spark)
        self.roster = job.roster
        # The only scan of the tests: metrics and stage counts start from these groups.
        self.tested = materialize(facts.test_groups(facts.valid_tests(job.inputs, job.as_of)))
        self.metrics = materialize(facts.doctor_metrics(job.inputs, job.config, job.as_of, self.tested.drop("rows")))
        self.report = materialize(facts.employee_doctor_report(self.roster, self.metrics))
        self.camps = self.report.select("tenant_id", "emp_id", "total_camps")

    def of(self, tenants: DataFrame) -> MonthRun:
        """The same run seen by some of its tenants only."""
        part = copy(self)
        for name in ("roster", "metrics", "report", "camps"):
            setattr(part, name, getattr(self, name).join(tenants.select("tenant_id"), "tenant_id", "left_semi"))
        return part

    def manifest(self) -> DataFrame:
        roster_keys = self.roster.select("tenant_id", "emp_id")
        known = self.metrics.join(roster_keys, ["tenant_id", "emp_id"], "left_semi")
        totals = known.groupBy("tenant_id").agg(F.sum("doc_total_camps").alias("_c"),
                                                F.sum("total_tests").alias("_t"))
        people = self.report.groupBy("tenant_id").agg(
            F.count(F.lit(1)).alias("employees"),
            F.sum(F.when(F.col("total_camps") > 0, 1).otherwise(0)).cast("bigint").alias("active_employees"))
        loaded = audits.loaded_documents(self.job.config, self.job.inputs.bucket_objects).select("tenant_id")
        return (self.job.config.join(loaded, "tenant_id", "left_semi")
                .join(people, "tenant_id", "left").join(totals, "tenant_id", "left")
                .select("tenant_id", "tenant_name",
                        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
                        F.coalesce("active_employees", F.lit(0)).cast("bigint").alias("active_employees"),
                        F.coalesce("_c", F.lit(0)).cast("bigint").alias("total_camps"),
                        F.coalesce("_t", F.lit(0)).cast("bigint").alias("total_tests"),
                        F.col("rx_key").isNotNull().alias("has_rx")))

    def waterfall(self, preset: Preset) -> DataFrame:
        builders = {"standard": wf.waterfall_standard, "reconciled": wf.waterfall_reconciled,
                    "cascade": wf.waterfall_cascade, "area_leaf": wf.waterfall_area_leaf}
        return builders[preset.name](self.roster, self.camps)

    def region_summary(self, preset: Preset, waterfall: DataFrame) -> DataFrame:
        return region_summary(preset, waterfall, self.roster, self.camps)

    def off_role(self, preset: Preset) -> DataFrame:
        return activity.off_role_activity(self.roster, self.metrics, preset.off_role_excludes)

    def column_widths(self, preset: Preset, waterfall: DataFrame, regions: DataFrame, off_role: DataFrame) -> DataFrame:
        """The widths of all reports of a preset."""
        doctors = self.report.select("tenant_id", F.inline("doctors"))
        parts = [(self.report.drop("doctors"), "employee_doctor_report"), (doctors, "employee_doctor_report"), (waterfall.drop("row_order", "row_kind", *preset.drops), "waterfall"),
                 (regions.drop("row_order"), "region_summary"), (off_role, "off_role")]
        return reduce(DataFrame.unionByName, [labels.column_widths(part, name, preset.name != "area_leaf") for part, name in parts])

    def stage_counts(self) -> DataFrame:
        j = self.job
        stages = {
            "roster": self.roster,
            "valid_tests": self.tested.select("tenant_id", "rows"),
            "valid_rx": facts.valid_rx(j.inputs, j.as_of),
            "test_groups": self.tested.select("tenant_id"),
            "doctor_metrics": self.metrics,
            "base_report": self.report,
            "off_role": self.off_role(PRESETS["standard"]),
        }
        return stage_counts(j, stages)


def region_summary(preset: Preset, waterfall: DataFrame, roster: DataFrame, camps: DataFrame) -> DataFrame:
    """RBM lines of a preset's report, ordered by SM then RBM name (nulls last).

    The standard and cascade presets take them from the waterfall, vacant regions
    included; the reconciled and area-leaf presets from their summary table.
    """
    if preset.region_from == "waterfall":
        rows = waterfall.where(F.col("designation") == "rbm")
    elif preset.name == "area_leaf":
        rows = wf.area_leaf_summary(roster, camps).where(F.col("designation") == "rbm")
    else:
        summary = wf.standard_summary(roster, camps, preset.mr_quota, h.placeholder_managers(roster))
        rows = summary.where(F.col("designation") == "rbm")
    order = Window.partitionBy("tenant_id").orderBy(F.asc_nulls_last("sm_name"), F.asc_nulls_last("rbm_name"), "emp_id", "name")
    return rows.select("tenant_id", "emp_id", "name", "designation", "rbm_name", "sm_name", "total_camps",
                       "expected_camps", "execution_percent", F.row_number().over(order).alias("row_order"))


def stage_counts(job: Job, stages: dict[str, DataFrame]) -> DataFrame:
    """Rows per tenant and stage for tenants whose roster loads, zeros included.

    A stage with a column `rows` is already counted in part.
    """
    loaded = audits.loaded_documents(job.config, job.inputs.bucket_objects).select("tenant_id")
    counts = None
    for name, df in stages.items():
        c = df.groupBy("tenant_id").agg((F.sum("rows") if "rows" in df.columns else F.count(F.lit(1))).alias("rows")).withColumn("stage", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    zeros = loaded.select("tenant_id", F.explode(F.array(*[F.lit(n) for n in stages])).alias("stage"),
                          F.lit(0).cast("bigint").alias("rows"))
    return (zeros.unionByName(counts.join(loaded, "tenant_id", "left_semi"))
            .groupBy("tenant_id", "stage").agg(F.sum("rows").cast("bigint").alias("rows")))


def run_month(job: Job, *preset_names: str) -> DataFrame:
    """Build and write every report of the presets for every configured tenant; return the manifest."""
    run = MonthRun(job)
    out = Publication(job.spark, job.as_of.replace(day=1))
    manifest = materialize(run.manifest())
    presets = [partial(write_preset, run, PRESETS[name], manifest, out) for name in preset_names]
    side_by_side(*presets, partial(write_shared, run, out))
    out.finish(job.config)
    return manifest.select(*MANIFEST_COLUMNS)


def run_assigned(job: Job, assignment: DataFrame) -> DataFrame:
    """Give every tenant of `assignment` (tenant_id, preset) the reports of its own preset.

    The tenants' earlier reports of the month go, those of other presets included; tenants outside
    the assignment keep theirs. Returns each tenant's camps, quota and off-role rows by its preset.
    """
    config = job.inputs.tenant_config.join(assignment.select("tenant_id"), "tenant_id", "left_semi")
    job = Job(job.spark, job.inputs.replace(tenant_config=config), job.as_of)
    run, out, results, steps = MonthRun(job), Publication(job.spark, job.as_of.replace(day=1)), [], []
    manifest = materialize(run.manifest())
    for preset in PRESETS.values():
        tenants = assignment.where(F.col("preset") == preset.name)
        part, mine = run.of(tenants), manifest.join(tenants.select("tenant_id"), "tenant_id", "left_semi")
        steps.append(partial(write_preset, part, preset, mine, out))
        role = roll_role(F.col("designation"))
        quota = F.when(role == "mr", preset.mr_quota).when(role == "abm", preset.abm_quota).otherwise(0)
        totals = part.report.groupBy("tenant_id").agg(F.sum(F.when(role == preset.leaf, F.col("total_camps"))).alias("total_camps"),
                                                      F.sum(quota).alias("expected_camps"))
        off_role = part.off_role(preset).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("off_role_rows"))
        results.append(mine.select("tenant_id", F.lit(preset.name).alias("preset")).join(totals, "tenant_id", "left").join(off_role, "tenant_id", "left"))
    side_by_side(*steps, partial(write_shared, run, out))
    out.finish(job.config)
    whole = reduce(DataFrame.unionByName, results).select("tenant_id", "preset", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_camps", "expected_camps", "off_role_rows")])
    return h.with_percent(whole).select("tenant_id", "preset", "total_camps", "expected_camps", "execution_percent", "off_role_rows")


def write_shared(run: MonthRun, out: Publication) -> None:
    """Write the reports that are the same for every preset."""
    job = run.job
    side_by_side(
        lambda: out.write(run.report, "employee_doctor_report", ["emp_id"]),
        lambda: out.write(run.stage_counts(), "stage_counts", ["stage"]),
        lambda: out.write(audits.rx_parse_failures(job.inputs, job.config, job.as_of), "quarantine/rx_parse_failures", ["rx_id"]))


def write_preset(run: MonthRun, preset: Preset, manifest: DataFrame, out: Publication) -> None:
    """Write the reports that depend on a preset, with one output per regional manager."""
    waterfall = materialize(run.waterfall(preset))
    shown = waterfall.drop(*preset.drops)
    styled = shown.withColumns({"fill": row_fill(F.col("designation")), "bold": row_bold(F.col("designation"))})
    off_role = run.off_role(preset)

    def write_regions() -> None:
        # Some presets build their regions from the roster: once, for the report and for its widths.
        regions = materialize(run.region_summary(preset, waterfall))
        side_by_side(
            lambda: out.write(run.column_widths(preset, waterfall, regions, off_role), f"{preset.name}/column_widths", ["report", "column"]),
            lambda: out.write(regions, f"{preset.name}/region_summary", ["row_order"]))

    blocks = labels.region_blocks(waterfall, preset.reserved_labels)
    blocks = blocks.drop(*[c for c in preset.drops if c in blocks.columns])
    side_by_side(
        lambda: out.write(blocks, f"{preset.name}/region_blocks", ["row_order"], ["label"], small=True),
        write_regions,
        lambda: out.write(styled, f"{preset.name}/waterfall", ["row_order"]),
        lambda: out.write(off_role, f"{preset.name}/off_role", ["emp_id"]),
        lambda: out.write(manifest, f"{preset.name}/manifest", []))


def month_report_date(month: dt.date, as_of: dt.date) -> dt.date:
    """Report date that rebuilds `month`: as_of within its own month, else the month's last day."""
    if month == as_of.replace(day=1):
        return as_of
    following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return following - dt.timedelta(days=1)


def refresh_months(job: Job, scope: DataFrame) -> list[dt.date]:
    """Rebuild and rewrite the reports of every (tenant, month) in `scope`.

    The scope is one row per tenant month with late or new rows, a short list, so the
    months are iterated on the driver; each month is one distributed run restricted to
    its listed tenants, and replaces their reports of every preset.
    """
    months = sorted({r["month"] for r in scope.select("month").distinct().collect()})
    for month in months:
        tenants = scope.where(F.col("month") == F.lit(month)).select("tenant_id")
        config = job.inputs.tenant_config.join(tenants, "tenant_id", "left_semi")
        run_month(Job(job.spark, job.inputs.replace(tenant_config=config), month_report_date(month, job.as_of)), *PRESETS)
    return months
