"""What every job shares: the bound input tables, the cleaned tenant list and the report date."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreport.functions.window import as_date
from fieldreport.session import materialize
from fieldreport.sources.config import clean_tenant_config
from fieldreport.sources.roster import load_rosters
from fieldreport.sources.tables import Inputs, load_inputs


def latest_camp_day(inputs: Inputs) -> dt.date:
    """The most recent camp day on record, the default report date.

    A camp dated after its row arrived is a typing error and does not count, so that one such row
    cannot move every report to a month without activity. The month-to-date window ends at the midnight
    that begins this day.
    """
    arrived = inputs.user_tests.where(F.col("camp_ts") <= F.col("created_ts"))
    value = arrived.agg(F.max(F.to_date("camp_ts")).alias("d")).first()["d"]
    if value is None:
        raise ValueError("no camp times on record; pass as_of explicitly")
    return value


class Job:
    """Inputs of one run. `as_of` is resolved from the data only when a report needs it."""

    def __init__(self, spark: SparkSession, inputs: Inputs, as_of: dt.date | str | None = None):
        self.spark = spark
        self.inputs = inputs
        self._as_of = as_date(as_of) if as_of is not None else None

    @cached_property
    def as_of(self) -> dt.date:
        return self._as_of if self._as_of is not None else latest_camp_day(self.inputs)

    @cached_property
    def config(self) -> DataFrame:
        return clean_tenant_config(self.inputs.tenant_config)

    @cached_property
    def roster(self) -> DataFrame:
        """Current employees of every configured tenant, materialized once per job."""
        return materialize(load_rosters(self.config, self.inputs.bucket_objects))


def job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> Job:
    return Job(spark, load_inputs(spark, root), as_of)
