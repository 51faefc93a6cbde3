import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spark_enrich import schemas
from spark_enrich.plans import refresh
from spark_enrich.plans.inputs import read_company_nodes, read_organizations
from spark_enrich.session import fresh_dir
from spark_enrich.sources.tables import read_table

from brute_force import enrich_companies as expected_enrichment


def refreshed(spark, root, batches):
    """The dataset after each batch, a batch being a condition on the page or fetch id."""
    path = fresh_dir(spark, "t-dataset")
    refresh.start_dataset(spark, path, read_organizations(spark, root))
    pages, details, funds = (read_table(spark, root, name) for name in ("company_pages", "detail_responses", "fund_responses"))
    states = []
    for batch in batches:
        refresh.refresh_dataset(spark, path, pages=pages.where(batch.format("page_id")), detail_responses=details.where(batch.format("fetch_id")),
                                fund_responses=funds.where(batch.format("fetch_id")))
        states.append([tuple(r) for r in refresh.read_dataset(spark, path).collect()])
    return states


@pytest.mark.parametrize("folder", ["odd"])
def test_batches_end_where_one_run_does(spark, data_root, folder):
    root = str(data_root / folder)
    (at_once,) = refreshed(spark, root, ["true"])
    first, second, third = refreshed(spark, root, ["{} % 2 = 0", "{} % 2 <> 0", "false"])
    assert Counter(r[:3] for r in second) == Counter(r[:3] for r in third) == Counter(r[:3] for r in at_once)
    assert all(r[3] for r in first) and not any(r[3] for r in third)
    known = {r[:3] for r in first}
    assert all(changed == ((company, listing, line) not in known) for company, listing, line, changed in second)
    assert {True, False} == {r[3] for r in second}
    # Every line is one that the enrichment of all nodes makes, for the company's newest node.
    assert {line for _, _, line, _ in second} <= set(expected_enrichment(root))
    newest = read_company_nodes(spark, root).where("_id is not null").groupBy("_id", "listing").agg(
        F.max_by(F.struct("title", "path"), F.struct("fetched_at", "page_id", "pos")).alias("n")).select("_id", "listing", "n.*").collect()
    got = {(company, listing, json.loads(line).get("title"), json.loads(line).get("path")) for company, listing, line, _ in second}
    assert got == {tuple(r) for r in newest}


def test_only_affected_companies_are_enriched_again(spark, sf01, monkeypatch):
    enriched = []
    enrich = refresh.enrich_with_tables
    monkeypatch.setattr(refresh, "enrich_with_tables", lambda companies, *a, **k: enriched.append(
        {tuple(r) for r in companies.select("company_id", "path").collect()}) or enrich(companies, *a, **k))
    url = read_table(spark, sf01, "detail_responses").where("status = 200").orderBy("fetch_id").first()
    refreshed(spark, sf01, ["{} <> " + str(url.fetch_id), "{} = " + str(url.fetch_id)])
    assert len(enriched[0]) > 50
    assert {f"https://portal.example/page-data{path}page-data.json" for _, path in enriched[1]} <= {url.url}


def test_storage_does_not_grow_with_the_matches_of_a_company(spark, tmp_path):
    # An invented company whose name 2000 organizations share.
    body = json.dumps({"result": {"data": {"allSanityCompanyPage": {"nodes": [{"_id": "c", "title": "Shared Name", "topic": "t" * 500, "fund": []}]}}}})
    pages = spark.createDataFrame([(1, "portfolio", body)], "page_id long, listing string, body string").withColumn("fetched_at", F.current_timestamp())
    none = spark.createDataFrame([], "fetch_id long, url string, status int, fetched_at timestamp, body string")
    fields = [F.lit(None).cast("string").alias(c) for c in schemas.ORGANIZATION_FIELDS if c not in ("uuid", "name")]
    organizations = spark.range(2000).select(F.col("id").cast("string").alias("uuid"), F.lit("SHARED name").alias("name"), *fields)
    path = str(tmp_path / "dataset")
    refresh.start_dataset(spark, path, organizations)
    refresh.refresh_dataset(spark, path, pages=pages, detail_responses=none, fund_responses=none)
    found = [json.loads(r.line) for r in refresh.read_dataset(spark, path).collect()]
    assert {line["organizationData"]["uuid"] for line in found} == {str(i) for i in range(2000)} and len(found) == 2000
    assert all(line["topic"] == "t" * 500 for line in found)
    tables = [t for t in (tmp_path / "dataset").iterdir() if t.name not in ("organizations", "commits")]
    assert all(spark.read.schema("company_id string").option("recursiveFileLookup", True).parquet(str(t)).count() <= 1 for t in tables)
