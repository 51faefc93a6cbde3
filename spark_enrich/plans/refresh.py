"""Upkeep of the enriched dataset as listing pages and lookup responses keep arriving.

The dataset holds the current record of each company and listing, enriched. A refresh
takes a batch of new pages and responses, finds the companies they affect (listed on a
newer page, or referring to a URL with a newer response), and enriches only those again.
A company's record is stored once, whatever the number of organizations of its name, and
organizations once each; the lines, one for each match, are put together when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich import schemas
from spark_enrich.functions.json import serialize_json
from spark_enrich.operators import lookups
from spark_enrich.operators.joins import bounded_broadcast, left_join_ignore_case
from spark_enrich.operators.keyed_tables import KeyedTables
from spark_enrich.operators.storage import store
from spark_enrich.plans.enrich import enrich_with_tables
from spark_enrich.plans.inputs import tagged_companies

COMPANY_KEY = ["company_id", "listing"]
# ``company`` and ``lookups`` are the JSON text before and after the organization.
_RECORDS = "company_id string, listing string, title string, company string, lookups string, since long"
_ORGANIZATIONS = ", ".join(f"{c} string" for c in schemas.ORGANIZATION_FIELDS)
_RESPONSES = "kind string, url string, fetch_id long, fetched_at timestamp, body string"


def start_dataset(spark: SparkSession, path: str, organizations: DataFrame) -> None:
    """Create an empty dataset in the folder ``path`` that matches ``organizations`` (parsed records)."""
    tables = KeyedTables(spark, path)
    named = organizations.select(*schemas.ORGANIZATION_FIELDS).where("name is not null")
    tables.write("organizations", named, F.lower("name"))
    tables.commit()


def _current_companies(pages: DataFrame) -> DataFrame:
    """The newest node of each company and listing; ``sdg`` as JSON text, which Parquet can hold."""
    nodes = tagged_companies(pages).drop("organizationData").where("_id is not null").withColumn("sdg", F.to_json("sdg"))
    newest = nodes.groupBy(F.col("_id").alias("company_id"), F.col("listing").alias("__listing")).agg(
        F.max_by(F.struct(*nodes.columns), F.struct("fetched_at", "page_id", "pos")).alias("node"))
    return newest.select("company_id", "node.*")


def _responses(batch: DataFrame, kind: str) -> DataFrame:
    newest = batch.where("status = 200").groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "body"), F.struct("fetched_at", "fetch_id")).alias("r"))
    return newest.select(F.lit(kind).alias("kind"), "url", "r.*")


def _urls(companies: DataFrame) -> DataFrame:
    """``company_id, listing, kind, url`` of every lookup a company needs."""
    return lookups.needed_urls(companies, keep=COMPANY_KEY)


def refresh_dataset(spark: SparkSession, path: str, *, pages: DataFrame, detail_responses: DataFrame, fund_responses: DataFrame) -> None:
    """Bring the dataset in ``path`` up to date with new pages and responses.

    A page older than the one a company was taken from, and a response older than the one
    in use, change nothing. If the refresh fails, the dataset stays as it was.
    """
    tables = KeyedTables(spark, path)
    responses = store(_responses(detail_responses, "detail").unionByName(_responses(fund_responses, "fund")), "new-responses")
    answered = tables.keep_newest("responses", responses, ["kind", "url"], ["fetched_at", "fetch_id"]).select("kind", "url")
    nodes = store(_current_companies(pages), "new-companies")
    listed = tables.keep_newest("companies", nodes, COMPANY_KEY, ["fetched_at", "page_id", "pos"]).select(*COMPANY_KEY)

    companies = tables.read("companies", nodes.schema)
    answered, _ = bounded_broadcast(answered, name="answered-urls")
    referring = _urls(companies).join(answered, ["kind", "url"], "left_semi").select(*COMPANY_KEY)
    affected, _ = bounded_broadcast(listed.unionByName(referring).distinct(), name="affected-companies")
    companies = store(companies.join(affected, COMPANY_KEY, "left_semi"), "companies-to-enrich")

    records = store(_enriched_companies(tables, companies), "enriched-companies")
    stored = tables.read("records", _RECORDS, tables.buckets_of(affected, *COMPANY_KEY))
    same = [*COMPANY_KEY, "company", "lookups"]
    dated = records.join(stored.select(*same, "since"), same, "left").withColumn("since", F.coalesce("since", F.lit(tables.refresh)).cast("long"))
    tables.write("records", stored.join(affected, COMPANY_KEY, "left_anti").unionByName(dated), *COMPANY_KEY)
    tables.commit()


def _enriched_companies(tables: KeyedTables, companies: DataFrame) -> DataFrame:
    """The records of ``companies`` without organizations, from the stored responses they need."""
    urls = store(_urls(companies).select("kind", "url").distinct(), "needed-urls")
    responses = tables.read("responses", _RESPONSES, tables.buckets_of(urls, "kind", "url")).join(urls, ["kind", "url"], "left_semi")
    details = lookups.detail_pages(responses.where("kind = 'detail'").select("url", "fetch_id", "body"))
    funds = lookups.fund_records(responses.where("kind = 'fund'").select("url", "fetch_id", "body"))
    typed = companies.withColumn("sdg", F.from_json("sdg", schemas.COMPANY["sdg"].dataType))
    enriched = enrich_with_tables(typed, None, details, funds, keep=[*COMPANY_KEY, "title"])
    before = F.struct(*[F.col(f"record.{c}") for c in schemas.ENRICHED_COMPANY_FIELDS])
    after = F.struct("record.organisationDetails", "record.fundData")
    return enriched.select(*COMPANY_KEY, "title", serialize_json(before).alias("company"), serialize_json(after).alias("lookups"))


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """``company_id, listing, line, changed``: the enriched lines, and whether the last refresh brought them."""
    tables = KeyedTables(spark, path)
    organizations = tables.read("organizations", _ORGANIZATIONS).select(
        "name", serialize_json(F.struct(*schemas.ORGANIZATION_FIELDS)).alias("organization"))
    matched = left_join_ignore_case(tables.read("records", _RECORDS), organizations, "title", "name", right_fields=["organization"])
    line = F.concat(
        F.expr("left(company, length(company) - 1)"), F.when(F.col("company") != "{}", ",").otherwise(""), F.lit('"organizationData":'),
        F.coalesce("organization", F.lit("{}")),
        F.when(F.col("lookups") != "{}", ",").otherwise(""), F.expr("substring(lookups, 2)"))
    return matched.select(*COMPANY_KEY, line.alias("line"), (F.col("since") == tables.refresh - 1).alias("changed"))
