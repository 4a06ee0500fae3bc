"""Edge cases of the packed prescription values, roster documents and tenant list."""

import json

import pytest
from pyspark.sql import functions as F

from fieldreport.functions.measures import execution_percent
from fieldreport.functions.text import json_members, packed_left, packed_right
from fieldreport.sources import roster as rs
from fieldreport.sources.config import clean_tenant_config


@pytest.mark.parametrize("value,rx,strips", [
    ("3| 10", 3, 10), ("3|4|5", 3, None), ("n/a| 4", None, 4), (" 7 | 8 ", 7, 8), ("5", None, None),
    ("|5", None, 5), ("5|", 5, None), ("", None, None), (None, None, None), ("1.5|2", None, 2),
    ("１２|3", None, 3), ("+2|-3", 2, -3), ("2147483648|1", None, 1), ("007|1", 7, 1),
])
def test_packed_values(spark, value, rx, strips):
    row = (spark.createDataFrame([(value,)], "v string")
           .select(packed_left(F.col("v")).alias("rx"), packed_right(F.col("v")).alias("s")).first())
    assert (row["rx"], row["s"]) == (rx, strips)


@pytest.mark.parametrize("total,expected,percent", [(1, 8, 12), (3, 8, 38), (23, 40, 57), (5, 0, 0), (9, 4, 225),
                                                   (1, 2, 50), (5, 8, 62), (7, 8, 88)])
def test_percent_rounds_half_to_even(spark, total, expected, percent):
    row = spark.createDataFrame([(total, expected)], "t bigint, e bigint").select(
        execution_percent(F.col("t"), F.col("e")).alias("p")).first()
    assert row["p"] == percent


def _docs(spark, bodies):
    return spark.createDataFrame([(t, b) for t, b in bodies.items()], "tenant_id string, body string")


def test_roster_document_rules(spark):
    # A made-up roster: key 4 appears twice (the later entry wins), key 007 keeps its zeros.
    body = ('{"4": {"mr_name": "Old", "mr_designation": "MR"}, '
            '"007": {"mr_name": "Zed", "region_list": ["H1", "H2"], "mr_region": "HQ"}, '
            '"8": {"mr_name": "Training"}, "9": {"mr_name": null, "region_list": "H3", "extra": 1}, '
            '"4": {"mr_name": "New", "abm_name": "A"}}')
    rows = {r["emp_id"]: r for r in rs.roster_rows(_docs(spark, {"T": body})).collect()}
    assert set(rows) == {"4", "007", "8", "9"}
    assert rows["4"]["name"] == "New" and rows["4"]["designation"] is None and rows["4"]["abm_name"] == "A"
    assert rows["007"]["region_list"] == "H1, H2" and rows["007"]["hq"] == "HQ"
    assert rows["9"]["region_list"] == "H3" and rows["9"]["name"] is None
    kept = {r["emp_id"] for r in rs.without_training(rs.roster_rows(_docs(spark, {"T": body}))).collect()}
    assert kept == {"4", "007", "9"}


def test_bad_document_only_hurts_its_tenant(spark):
    # Made-up documents: one truncated upload, one whose value is not an object, one good.
    docs = _docs(spark, {"A": '{"1": {"mr_name": "X"', "B": '{"1": "text"}', "C": '{"1": {"mr_name": "Y"}}',
                         "D": '{"1": null}', "E": "[1, 2]"})
    rows = rs.roster_rows(docs).collect()
    assert [(r["tenant_id"], r["name"]) for r in rows] == [("C", "Y")]


def test_tenant_list_cleaning(spark):
    cfg = spark.createDataFrame([
        ("T1", "N", "\t 'folder/a.json' \n", "  key_1 "),
        ("T2", "N", ' "b.json"', "   "),
        ("T3", "N", "c.json", None),
        ("T4", "N", "'\"d e.json\"'", ""),
    ], "tenant_id string, tenant_name string, roster_path string, rx_key string")
    got = {r["tenant_id"]: (r["roster_path"], r["rx_key"]) for r in clean_tenant_config(cfg).collect()}
    assert got == {"T1": ("folder/a.json", "key_1"), "T2": ("b.json", None), "T3": ("c.json", None),
                   "T4": ("d e.json", None)}


def test_duplicate_keys_match_python_json(spark):
    # Python's json module keeps the later of repeated keys; the loader must agree.
    body = '{"1": {"mr_name": "a"}, "2": {"mr_name": "b"}, "1": {"mr_name": "c"}, "2": {"mr_name": "d"}}'
    want = {k: v["mr_name"] for k, v in json.loads(body).items()}
    got = {r["emp_id"]: r["name"] for r in rs.roster_rows(_docs(spark, {"T": body})).collect()}
    assert got == want


def test_tenant_list_file_round_trip(spark, scratch_dir):
    import os

    from fieldreport.sources.config import read_tenant_list

    path = os.path.join(scratch_dir, "tenants.csv")
    with open(path, "w") as fh:
        fh.write('tenant_id,tenant_name,roster_path,rx_key\nT1,One,"  \'a.json\' ",k\nT2,Two,b.json,\n')
    got = {r["tenant_id"]: (r["roster_path"], r["rx_key"])
           for r in clean_tenant_config(read_tenant_list(spark, path)).collect()}
    assert got == {"T1": ("a.json", "k"), "T2": ("b.json", None)}


def test_catalog_lists_json_files(spark, scratch_dir):
    import os

    from fieldreport.sources.catalog import json_files

    os.makedirs(os.path.join(scratch_dir, "bucket", "sub"))
    for name in ("a.json", "sub/b.json", "c.JSON", "d.json.bak"):
        with open(os.path.join(scratch_dir, "bucket", name), "w") as fh:
            fh.write("{}")
    got = sorted(os.path.basename(r["path"]) for r in json_files(spark, os.path.join(scratch_dir, "bucket")).collect())
    assert got == ["a.json", "b.json"]


# Made-up prescription texts, most of them malformed.
@pytest.mark.parametrize("text,value", [
    ('{"b": "1|2"}', "1|2"), ("{'b': '1|2'}", None), ('{"b":"1|2"} junk', None), ('{"b":"1|2"},{"b":"3|4"}', None), ('{"b": 5}', "5"),
    ('{"b": true}', "true"), ('{"b": null}', None), ('{"b": {"c": 1}}', None), ('{"b": ["1|2"]}', None), ('{"B": "1|2"}', None),
    ('{"b": "1|2", "b": "3|4"}', "3|4"), ("{}", None), ("", None), (None, None), ('"b"', None), ('{"b": "1|2"', None),
])
def test_json_member_is_read_strictly(spark, text, value):
    from fieldreport.functions.text import json_member

    row = spark.createDataFrame([(text, "b")], "t string, k string").select(json_member(F.col("t"), F.col("k")).alias("v")).first()
    assert row["v"] == value


def test_roster_with_trailing_text_or_single_quotes_is_none(spark):
    docs = _docs(spark, {"A": '{"1": {"mr_name": "X"}} x', "B": "{'1': {'mr_name': 'X'}}", "C": '{"1": {"mr_name": "Y"}}\n'})
    assert [r["tenant_id"] for r in rs.roster_rows(docs).collect()] == ["C"]


def test_a_region_string_that_looks_like_a_list_is_kept(spark):
    body = '{"1": {"region_list": ["N", "S"]}, "2": {"region_list": "[\\"N\\", \\"S\\"]"}, "3": {"region_list": "N"}, "4": {}, "1": {"region_list": ["W"]}}'
    rows = {r["emp_id"]: r["region_list"] for r in rs.roster_rows(_docs(spark, {"T": body})).collect()}
    assert rows == {"1": "W", "2": '["N", "S"]', "3": "N", "4": None}


def test_more_doctors_than_slots_are_an_error(spark):
    from fieldreport.operators import facts

    doctors = "array(named_struct('doctor_name', 'A', 'doctor_id', 'a', 'doc_total_camps', 1L, 'total_tests', 1L, 'total_rx', 0L, 'total_strips', 0L))"
    others = [f"'' AS {c}" for c in facts.REPORT_COLUMNS if c not in ("emp_id", "doctors")]
    report = spark.sql(f"SELECT '7' AS emp_id, {doctors} AS doctors, {', '.join(others)}")
    assert facts.wide_report(report, 2).first()["Doctor 1"] == "A"
    with pytest.raises(Exception, match="employee 7 has 1 doctors for 0 slots"):
        facts.wide_report(report, 0).collect()


def test_a_json_text_is_parsed_once_for_all_its_members(spark):
    members = spark.range(1).select(json_members(F.concat(F.lit('{"a": '), F.col("id"), F.lit("}"))).alias("m"))
    assert members._jdf.queryExecution().analyzed().toString().count("from_json") == 1
