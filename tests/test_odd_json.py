"""JSON documents with odd parts, made up for these tests: each part costs only itself."""

import json

from pyspark.sql import functions as F

from spark_enrich import schemas
from spark_enrich.functions.countries import country_alpha3
from spark_enrich.operators.lookups import fund_records, lookup_details
from spark_enrich.operators.records import explode_json_path, parse_json_records


def test_text_after_the_object_makes_a_line_corrupt(spark):
    good = ['{"name":"a"}', ' {"name":"a"} \t', "{}", '{"name":"}{"}']
    bad = ['{"name":"a"}{"name":"b"}', '{"name":"a"} xyz', '{"name":"a"}]', '{"name":"a"},{}', '{"name":"a"}}', "", " ", "[]", "5", '{"name":']
    lines = spark.createDataFrame([(line,) for line in [*good, *bad, None]], "line string")
    rows = parse_json_records(lines, "line", schemas.ORGANIZATION).collect()
    assert {r.line for r in rows if r.ok} == set(good)
    assert {r.corrupt for r in rows if not r.ok} == {*bad, None}
    assert all(r.name is None for r in rows if not r.ok)


def test_numbers_keep_their_decimal_text(spark):
    numbers = ["12345678.9", "25000000.0", "25000000.5", "7", "-1.50", "0.00001", "123456789012345678901", "0.12345678901234567891", "1e3"]
    texts = {t: t for t in numbers} | {'"2.5E7"': "2.5E7", '"a, 1.5 \\\\"': "a, 1.5 \\", '"\\": 2.5"': '": 2.5'}
    lines = spark.createDataFrame([(f'{{"name":{t}}}',) for t in texts], "line string")
    rows = parse_json_records(lines, "line", schemas.ORGANIZATION).collect()
    assert {r.line[8:-1]: r.name for r in rows} == texts
    nodes = ", ".join(f'{{"_id": {t}, "fund": [{{"title": {t}}}]}}' for t in texts)
    pages = spark.createDataFrame([('{"result":{"data":{"allSanityCompanyPage":{"nodes":[' + nodes + "]}}}}",)], "body string")
    rows = explode_json_path(pages, "body", schemas.LISTING_NODES_PATH, schemas.COMPANY).collect()
    assert [r.element["_id"] for r in rows] == [r.element.fund[0].title for r in rows] == list(texts.values())


def test_a_body_with_text_after_the_object_counts_as_unparsable(spark):
    body = '{"result":{"data":{"sanityFund":{"title":"F","size":25000000.5}}}}'
    responses = spark.createDataFrame([(1, "a", body), (2, "b", body + " trailing")], "fetch_id long, url string, body string")
    found = {r.url: (r.parsed, r.record and r.record["size"]) for r in fund_records(responses).collect()}
    assert found == {"a": (True, "25000000.5"), "b": (False, None)}


def test_odd_elements_cost_only_themselves(spark):
    nodes = [{"_id": "a", "fund": [5, {"path": "/f", "title": "F"}, "x"]}, 5, "text", [1], None, {"_id": "b", "fund": None, "sdg": [{}]}]
    body = json.dumps({"result": {"data": {"allSanityCompanyPage": {"nodes": nodes}}}})
    pages = spark.createDataFrame([(1, body), (2, body + "{}"), (3, None)], "page_id long, body string")
    rows = explode_json_path(pages, "body", schemas.LISTING_NODES_PATH, schemas.COMPANY).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos) for r in rows] == [(1, i) for i in range(6)]
    assert [r.element and r.element["_id"] for r in rows] == ["a", None, None, None, None, "b"]
    assert [link and link.title for link in rows[0].element.fund] == [None, "F", None]
    assert rows[5].element.fund is None and len(rows[5].element.sdg) == 1


def test_every_country_has_a_code(spark):
    names = {"Kenya": "KEN", "Morocco": "MAR", "Serbia": "SRB", "Sweden": "SWE", "Czechia": "CZE", "Turkey": "TUR",
             "South Korea": "KOR", "Hong Kong": "HKG", "Vietnam": "VNM", "Atlantis": None, None: None}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", country_alpha3("name").alias("code"))
    assert {r.name: r.code for r in rows.collect()} == names


def test_companies_without_a_path_spread_over_tasks(spark):
    companies = spark.range(4000).select("id", F.when(F.col("id") < 2, F.lit("/a/")).alias("path"))
    details = spark.createDataFrame(
        [(schemas.LOOKUP_URL_PREFIX + "/a/" + schemas.LOOKUP_URL_SUFFIX, ("w",))], "url string, details struct<website:string>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_details(companies, details)
        sizes = [r.n for r in joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
        found = joined.where("organisationDetails is not null").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert found == 2 and sum(sizes) == 4000 and max(sizes) < 2000
