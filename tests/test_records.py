import pytest
from pyspark.sql import types as T

from spark_enrich import schemas
from spark_enrich.operators import records

ORG_LINES = [
    '{"uuid":"u1","name":"Acme","employee_count":12,"rank":3}',
    '{"uuid":"u2","Name":"Wrong Case"}',
    '{"uuid":"u3","name":"\\u00c9clair","short_description":null}',
    '{"uuid":"u4","na',
    "",
    "   ",
    "[1,2]",
    '"text"',
    "null",
    "{}",
]


def test_parse_json_records_keeps_bad_lines_visible(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ORG_LINES)], "i int, line string")
    out = {r.i: r for r in records.parse_json_records(df, "line", schemas.ORGANIZATION, keep=["i"]).collect()}
    assert out[0].ok and out[0].uuid == "u1" and out[0].name == "Acme" and out[0].employee_count == "12"
    assert out[0].corrupt is None
    assert out[1].ok and out[1].name is None
    assert out[2].ok and out[2].name == "Éclair" and out[2].short_description is None
    for i in (3, 4, 5, 6, 7, 8):
        assert not out[i].ok and out[i].corrupt == ORG_LINES[i] and out[i].uuid is None
    assert out[9].ok and out[9].uuid is None


def test_parsed_objects_keeps_only_objects_and_repeats(spark):
    df = spark.createDataFrame([(s,) for s in ORG_LINES + ORG_LINES[:1]], "line string")
    out = records.parsed_objects(df, "line", schemas.ORGANIZATION)
    assert sorted(r.uuid or "-" for r in out.collect()) == ["-", "u1", "u1", "u2", "u3"]


PAGES = [
    (1, '{"result":{"data":{"allSanityCompanyPage":{"nodes":[{"_id":1,"title":"A"},{"_id":"b","Title":"B","x":[1]}]}}}}'),
    (2, '{"result":{"data":{"allSanityCompanyPage":{"nodes":[]}}}}'),
    (3, '{"result":{"data":{"allSanityCompanyPage":{"nodes":{"_id":"c"}}}}}'),
    (4, '{"result":{"data":{}}}'),
    (5, '{"result":{"data":{"allSanityCompanyPage":{"nodes":[{"_id":"d"}'),
    (6, '{\n "result": {"data": {"allSanityCompanyPage": {"nodes": [{"_id": "e", "fund": "oops", "title": "E"}]}}}\n}'),
    (7, ""),
]


def test_explode_json_path_rows_positions_and_bad_documents(spark):
    df = spark.createDataFrame(PAGES, "page_id long, body string")
    out = records.explode_json_path(df, "body", schemas.LISTING_NODES_PATH, schemas.COMPANY)
    got = sorted((r.page_id, r.pos, r.element["_id"], r.element["title"], r.element["fund"]) for r in out.collect())
    assert got == [(1, 0, "1", "A", None), (1, 1, "b", None, None), (6, 0, "e", "E", None)]


def test_explode_json_path_rejects_unsupported_paths(spark):
    df = spark.createDataFrame(PAGES[:1], "page_id long, body string")
    for bad in ("$..nodes", "$.a[*]", "$.a[?(@.x)]", "result.data"):
        with pytest.raises(ValueError):
            records.explode_json_path(df, "body", bad, T.StringType())


def test_tag_source_replaces_existing_values(spark):
    df = spark.createDataFrame([("yes",), (None,), ("false",)], "isDivestment string")
    assert [r.isDivestment for r in records.tag_source(df, "isDivestment", "true").collect()] == ["true"] * 3


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v int")
    b = spark.createDataFrame([(1, "x")], "v int, k string")
    assert records.union_all(a, b).count() == 3


def test_keys_by_column_and_lowercase(spark):
    df = spark.createDataFrame([("Stealth Startup",), ("STEALTH STARTUP",), ("stealth startup ",), (None,)], "name string")
    exact = [r.key for r in records.key_by_column(df, "name").collect()]
    lower = [r.key for r in records.key_by_lowercase(df, "name").collect()]
    assert exact == ["Stealth Startup", "STEALTH STARTUP", "stealth startup ", None]
    assert lower == ["stealth startup", "stealth startup", "stealth startup ", None]
    assert [r.match_key for r in records.select_match_keys(df, "name").collect()] == lower


def test_compare_datasets_ignores_order_and_counts_duplicates(spark):
    left = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "line string")
    same = spark.createDataFrame([("c",), ("b",), ("a",), ("b",)], "line string")
    other = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "line string")
    assert records.compare_datasets(left, same).count() == 0
    got = sorted(tuple(r) for r in records.compare_datasets(left, other).collect())
    assert got == [("b", 2, 1), ("d", 0, 1)]


def test_compare_datasets_is_byte_exact(spark):
    left = spark.createDataFrame([("a ",), ("A",)], "line string")
    right = spark.createDataFrame([("a",), ("A",)], "line string")
    got = sorted(tuple(r) for r in records.compare_datasets(left, right).collect())
    assert got == [("a", 0, 1), ("a ", 1, 0)]


