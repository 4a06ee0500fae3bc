"""Roster documents: one JSON object per tenant, employee key -> attributes.

Documents are read as text and parsed with a declared map schema, so an object that
is not valid JSON, or not an object of objects, parses to null and only its own tenant
loses its roster. The same key may occur twice in a document; the later entry wins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreport import schemas
from fieldreport.functions.text import json_object

# Roster attribute names and the column each becomes.
ATTRIBUTES = {
    "name": "mr_name",
    "designation": "mr_designation",
    "abm_name": "abm_name",
    "rbm_name": "rbm_name",
    "sm_name": "sm_name",
    "state": "state",
    "city": "city",
    "hq": "mr_region",
}
ROSTER_COLUMNS = ["tenant_id", "emp_id", *ATTRIBUTES, "region_list"]
TRAINING = "Training"


def roster_documents(config: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """(tenant_id, roster_path, body) for each configured tenant whose roster object exists.

    Only the objects named by the configuration are read: the join keeps the bucket scan
    to the path and body columns and the tenant list is tiny, so it is broadcast.
    """
    objects = bucket_objects.select(F.col("path").alias("roster_path"), "body")
    return config.select("tenant_id", "roster_path").join(objects, "roster_path", "inner")


def roster_files(spark: SparkSession, config: DataFrame, folder: str) -> DataFrame:
    """The configured roster files below `folder` as (path, body), to be used like the object bucket.

    The folder is listed without reading; then only the files that the tenant list names, one a
    tenant, are opened. A named file that does not exist is left out.
    """
    def local(path: str) -> str:
        return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)

    below = len(local(folder.rstrip("/"))) + 2
    name = F.substring(F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), below, 1 << 30)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    wanted = config.select(F.col("roster_path").alias("name")).distinct()
    found = [r["path"] for r in files.load(folder).select("path", name.alias("name")).join(wanted, "name", "left_semi").collect()]
    if not found:
        return spark.createDataFrame([], "path string, body string")
    exact = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in found]
    return files.load(exact).select(name.alias("path"), F.decode("content", "UTF-8").alias("body"))


def parse_document(body: Column) -> Column:
    """The document as a map of maps; null unless every top-level value is an object."""
    doc = json_object(body, schemas.ROSTER_DOCUMENT.simpleString())
    return F.when(F.forall(F.map_values(doc), lambda v: v.isNotNull()), doc)


def is_roster_document(body: Column) -> Column:
    """True when the text is a JSON object whose values are all objects."""
    return body.isNotNull() & parse_document(body).isNotNull()


def document_entries(docs: DataFrame, keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """Every top-level entry of each document, in document order: keys..., pos, emp_id, attrs, regions.

    regions is the region list where it is a JSON list; a string that only looks like one is none.
    """
    typed = F.from_json("body", "map<string,map<string,variant>>")
    lists = F.transform(F.map_values(typed), lambda v: F.try_variant_get(F.try_element_at(v, F.lit("region_list")), "$", "array<string>"))
    docs = docs.select(*keys, parse_document(F.col("body")).alias("document"), lists.alias("lists"))
    entries = docs.select(*keys, "lists", F.posexplode("document").alias("pos", "emp_id", "attrs"))
    return entries.withColumn("regions", F.get("lists", "pos")).drop("lists")


def latest_entries(entries: DataFrame, keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """One entry per employee key, the one written last in the document."""
    w = Window.partitionBy(*keys, "emp_id").orderBy(F.col("pos").desc())
    return (entries.withColumn("_last", F.row_number().over(w))
            .where(F.col("_last") == 1).drop("_last", "pos"))


def entry_columns(entries: DataFrame, keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    attrs = F.col("attrs")
    cols = [F.try_element_at(attrs, F.lit(src)).alias(dst) for dst, src in ATTRIBUTES.items()]
    return entries.select(*keys, "emp_id", *cols,
                          F.coalesce(F.array_join("regions", ", "), F.try_element_at(attrs, F.lit("region_list"))).alias("region_list"))


def roster_rows(docs: DataFrame, keys: tuple[str, ...] = ("tenant_id",)) -> DataFrame:
    """All current employees of each document, Training rows included."""
    return entry_columns(latest_entries(document_entries(docs, keys), keys), keys)


def without_training(roster: DataFrame) -> DataFrame:
    """Drop rows named exactly "Training" (case-sensitive); null names stay."""
    return roster.where(~F.col("name").eqNullSafe(TRAINING))


def load_rosters(config: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """One row per employee of each configured tenant, Training rows removed."""
    return without_training(roster_rows(roster_documents(config, bucket_objects))).select(*ROSTER_COLUMNS)
