"""Declared schemas of the input tables.

Reading with a declared schema keeps the plan stable, skips inference and lets the
Parquet reader prune columns and push filters down.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()

ACCOUNTS = T.StructType([
    T.StructField("account_id", S),
    T.StructField("account_name", S),
    T.StructField("status", S),
    T.StructField("created_ts", TS),
])

TENANT_CONFIG = T.StructType([
    T.StructField("tenant_id", S),
    T.StructField("tenant_name", S),
    T.StructField("roster_path", S),
    T.StructField("rx_key", S),
])

BUCKET_OBJECTS = T.StructType([
    T.StructField("path", S),
    T.StructField("byte_size", L),
    T.StructField("modified_ts", TS),
    T.StructField("content_type", S),
    T.StructField("body", S),
])

USER_TESTS = T.StructType([
    T.StructField("test_id", S),
    T.StructField("tenant_id", S),
    T.StructField("emp_id", S),
    T.StructField("doctor_id", S),
    T.StructField("doctor_name", S),
    T.StructField("org_id", S),
    T.StructField("camp_ts", TS),
    T.StructField("status_code", I),
    T.StructField("is_deleted", I),
    T.StructField("created_ts", TS),
])

RX_ENTRIES = T.StructType([
    T.StructField("rx_id", S),
    T.StructField("tenant_id", S),
    T.StructField("org_id", S),
    T.StructField("camp_ts", TS),
    T.StructField("is_deleted", I),
    T.StructField("prescriptions", S),
    T.StructField("created_ts", TS),
])

TABLES = {
    "accounts": ACCOUNTS,
    "tenant_config": TENANT_CONFIG,
    "bucket_objects": BUCKET_OBJECTS,
    "user_tests": USER_TESTS,
    "rx_entries": RX_ENTRIES,
}

# A roster document: employee key -> attribute -> value. Non-string attribute
# values (lists, numbers) arrive as their JSON text.
ROSTER_DOCUMENT = T.MapType(S, T.MapType(S, S))

DOCTOR_SLOT = T.StructType([
    T.StructField("doctor_name", S),
    T.StructField("doctor_id", S),
    T.StructField("doc_total_camps", L),
    T.StructField("total_tests", L),
    T.StructField("total_rx", L),
    T.StructField("total_strips", L),
])
