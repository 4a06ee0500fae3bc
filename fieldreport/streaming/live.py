"""Structured Streaming jobs over the fact tables.

Each job reads a fact table as a file stream in arrival order, keeps its state in a
checkpoint under the cluster's shared checkpoint folder, and writes every micro-batch
to a folder named by its batch id with overwrite, so a batch replayed after a stop
replaces its own output instead of doubling it. The current result is the latest
value written for each key.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreport import schemas
from fieldreport.functions.text import json_member, packed_left, packed_right
from fieldreport.functions.window import camp_month
from fieldreport.session import checkpoint_dir

ON_TIME_HOURS = 48


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and sink folder of `job` over `source`, under the shared checkpoint folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/streams/{job}/{tag}"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A file stream of `<root>/<table>.parquet`, whether that is a folder of files or one file.

    New files in the folder are picked up in modification order; a single-file table is
    streamed from its parent folder with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    # Without a limit on age, a backfill whose files keep their old times is read too.
    reader = spark.readStream.schema(schemas.TABLES[table]).option("maxFileAge", "36500d")
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root.rstrip("/"))


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(query_df: DataFrame, base: str, mode: str = "update", writer=None) -> None:
    """Run a streaming query over everything available now, then stop.

    Deduplication state grows with the distinct keys seen, so it is kept in RocksDB
    (off-heap, spilled to local disk, snapshotted to the checkpoint) unless the session
    names another state store.
    """
    spark = query_df.sparkSession
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    q = (query_df.writeStream.outputMode(mode)
         .option("checkpointLocation", f"{base}/checkpoint")
         .foreachBatch(writer or _batch_writer(f"{base}/sink"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a folder that earlier batches wrote; none if no batch has made it yet."""
    return spark.read.schema(schema).parquet(path) if _is_dir(spark, path) else spark.createDataFrame([], schema)


def latest_values(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """The last value written for each key across all batches of `sink`."""
    rows = written(spark, sink, f"{schema}, batch_id bigint")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def counted_test_stream(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    s = read_stream(spark, root, "user_tests")
    s = s.where((F.col("status_code") == 200) & (F.col("is_deleted") == 0) & F.col("camp_ts").isNotNull())
    return s.join(accounts.select(F.col("account_id").alias("tenant_id")), "tenant_id", "left_semi")


LIVE_CAMPS_SCHEMA = "tenant_id string, emp_id string, month date, tests bigint, camps bigint"


def live_employee_camps(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """Tests and camps per employee and camp month, maintained from the test stream.

    Each row yields two distinct keys, its test id and its camp (doctor id, doctor name,
    organisation, day); streaming deduplication keeps each key once, so repeated rows
    and any arrival order give the batch answer, and late rows revise earlier months.
    """
    base = state_root(spark, "live_employee_camps", root)
    rows = counted_test_stream(spark, root, accounts).select(
        "tenant_id", "emp_id", camp_month(F.col("camp_ts")).alias("month"),
        F.explode(F.array(
            F.struct(F.lit("t").alias("kind"), F.col("test_id").alias("k1"), F.lit(None).cast("string").alias("k2"),
                     F.lit(None).cast("string").alias("k3"), F.lit(None).cast("date").alias("kd")),
            F.struct(F.lit("c").alias("kind"), F.col("doctor_id").alias("k1"), F.col("doctor_name").alias("k2"),
                     F.col("org_id").alias("k3"), F.to_date("camp_ts").alias("kd")))).alias("k"))
    keys = rows.select("tenant_id", "emp_id", "month", "k.*").dropDuplicates(
        ["tenant_id", "emp_id", "month", "kind", "k1", "k2", "k3", "kd"])
    counts = (keys.groupBy("tenant_id", "emp_id", "month")
              .agg(F.sum(F.when(F.col("kind") == "t", 1).otherwise(0)).cast("bigint").alias("tests"),
                   F.sum(F.when(F.col("kind") == "c", 1).otherwise(0)).cast("bigint").alias("camps")))
    run_to_end(counts, base)
    return latest_values(spark, f"{base}/sink", ["tenant_id", "emp_id", "month"], LIVE_CAMPS_SCHEMA)


LIVE_RX_SCHEMA = "tenant_id string, org_id string, camp_date date, rows bigint, total_rx bigint, total_strips bigint"


def live_org_rx_totals(spark: SparkSession, root: str, accounts: DataFrame, config: DataFrame) -> DataFrame:
    """Prescription and strip totals of the configured brand per organisation and camp day."""
    base = state_root(spark, "live_org_rx_totals", root)
    s = read_stream(spark, root, "rx_entries")
    s = (s.where((F.col("is_deleted") == 0) & F.col("camp_ts").isNotNull())
         .join(accounts.select(F.col("account_id").alias("tenant_id")), "tenant_id", "left_semi")
         .join(config.where(F.col("rx_key").isNotNull()).select("tenant_id", "rx_key"), "tenant_id", "inner"))
    value = json_member(F.col("prescriptions"), F.col("rx_key"))
    totals = (s.withColumn("_v", value)
              .groupBy("tenant_id", "org_id", F.to_date("camp_ts").alias("camp_date"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(packed_left(F.col("_v"))).cast("bigint").alias("total_rx"),
                   F.sum(packed_right(F.col("_v"))).cast("bigint").alias("total_strips")))
    run_to_end(totals, base)
    return latest_values(spark, f"{base}/sink", ["tenant_id", "org_id", "camp_date"], LIVE_RX_SCHEMA)


LEDGER_SCHEMA = "tenant_id string, camp_date date, test_id string"


def daily_on_time_counts(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """On-time versus late tests per tenant and camp day, with 48 hours of allowed lateness.

    A row is on time when it arrives by the end of its camp day plus 48 hours. Each
    micro-batch appends its distinct (tenant, day, test) keys to an on-time ledger or
    to a separate late ledger, and emits a day's final on-time count once the arrival
    clock (the latest arrival seen) has passed the day's deadline.
    """
    base = state_root(spark, "daily_on_time_counts", root)
    deadline = F.to_timestamp_ntz(F.date_add(F.to_date("camp_ts"), 1).cast("string")) \
        + F.expr(f"INTERVAL {ON_TIME_HOURS} HOURS")
    rows = (counted_test_stream(spark, root, accounts)
            .select("tenant_id", F.to_date("camp_ts").alias("camp_date"), "test_id", "created_ts",
                    deadline.alias("deadline")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        on_time = batch.where(F.col("created_ts") <= F.col("deadline"))
        (on_time.select("tenant_id", "camp_date", "test_id").distinct()
         .write.mode("overwrite").partitionBy("camp_date").parquet(f"{base}/on_time/batch_id={batch_id}"))
        (batch.where(F.col("created_ts") > F.col("deadline"))
         .select("tenant_id", "camp_date", "test_id", "created_ts")
         .write.mode("overwrite").parquet(f"{base}/late/batch_id={batch_id}"))
        clock = batch.agg(F.max("created_ts")).first()[0]
        batch.unpersist()
        if clock is not None:
            finalise_days(batch.sparkSession, base, clock, batch_id)

    run_to_end(rows, base, mode="append", writer=write)
    return on_time_result(spark, base)


def finalise_days(spark: SparkSession, base: str, clock, batch_id: int) -> None:
    """Emit the on-time count of every day whose deadline the arrival clock has passed.

    Closed days form a prefix of the calendar, so a batch only reads the ledger's days
    after the last day already emitted and up to the new cutoff (partition pruning on
    camp_date), never the whole ledger.
    """
    cutoff = (clock - dt.timedelta(hours=24 + ON_TIME_HOURS)).date()
    last = written(spark, f"{base}/final", "tenant_id string, camp_date date, on_time_tests bigint").agg(F.max("camp_date")).first()[0]
    if last is not None and last >= cutoff:
        return
    ledger = written(spark, f"{base}/on_time", LEDGER_SCHEMA)
    due = F.to_timestamp_ntz(F.date_add(F.col("camp_date"), 1).cast("string")) \
        + F.expr(f"INTERVAL {ON_TIME_HOURS} HOURS")
    window = F.col("camp_date") <= F.lit(cutoff)
    if last is not None:
        window = window & (F.col("camp_date") > F.lit(last))
    closed = ledger.where(window & (due < F.lit(clock.isoformat(sep=" ")).cast("timestamp_ntz")))
    (closed.groupBy("tenant_id", "camp_date").agg(F.count_distinct("test_id").alias("on_time_tests"))
     .write.mode("overwrite").parquet(f"{base}/final/batch_id={batch_id}"))


def final_counts(spark: SparkSession, root: str) -> DataFrame:
    """Days emitted as final so far, with their on-time counts."""
    return spark.read.parquet(f"{state_root(spark, 'daily_on_time_counts', root)}/final").drop("batch_id")


def on_time_result(spark: SparkSession, base: str) -> DataFrame:
    """Counts from the two ledgers: on-time test ids, and late ids with no on-time row."""
    on_time, late = [written(spark, f"{base}/{ledger}", LEDGER_SCHEMA).distinct() for ledger in ("on_time", "late")]
    late_only = late.join(on_time, ["tenant_id", "camp_date", "test_id"], "left_anti")
    return (on_time.withColumn("_on", F.lit(1)).unionByName(late_only.withColumn("_on", F.lit(0)))
            .groupBy("tenant_id", "camp_date")
            .agg(F.sum("_on").cast("bigint").alias("on_time_tests"),
                 F.sum(1 - F.col("_on")).cast("bigint").alias("late_tests")))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The late ledger of daily_on_time_counts: rows that arrived after their deadline."""
    return spark.read.parquet(f"{state_root(spark, 'daily_on_time_counts', root)}/late")

