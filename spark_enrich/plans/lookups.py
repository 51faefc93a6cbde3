"""Jobs over the recorded detail and fund responses, and the lookups that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich import schemas
from spark_enrich.functions.json import exact_numbers, is_json_object_text, parse_json, with_parsed_json
from spark_enrich.functions.json import serialize_json as serialize_json_expr
from spark_enrich.functions.text import flatten_rich_text as flatten_rich_text_expr
from spark_enrich.functions.text import lookup_url
from spark_enrich.operators import joins, lookups
from spark_enrich.plans.inputs import read_company_nodes, read_organizations
from spark_enrich.session import fresh_dir
from spark_enrich.sources import fetch
from spark_enrich.sources.tables import read_table

RESPONSE_COLUMNS = ("fetch_id", "url", "status", "fetched_at", "body")


def _responses(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table, *RESPONSE_COLUMNS)


def _fund_table(spark: SparkSession, root: str) -> DataFrame:
    return lookups.fund_records(lookups.latest_ok_responses(_responses(spark, root, "fund_responses")))


def _detail_table(spark: SparkSession, root: str) -> DataFrame:
    return lookups.detail_pages(lookups.latest_ok_responses(_responses(spark, root, "detail_responses")))


def flatten_rich_text(spark: SparkSession, root: str) -> DataFrame:
    """The flattened description of every successful detail response with a page."""
    envelope = schemas.schema_at_path(schemas.DETAIL_PAYLOAD_PATH, schemas.DETAILS_RAW)
    resp = _responses(spark, root, "detail_responses").where(F.col("status") == 200)
    parsed = with_parsed_json(resp, "body", envelope, "__doc")
    with_page = parsed.select("fetch_id", "url", F.col("__doc.result.data.sanityCompanyPage").alias("page"))
    with_page = with_page.where(F.col("page").isNotNull())
    return with_page.select("fetch_id", "url", flatten_rich_text_expr(F.col("page._rawBody")).alias("description"))


def flatten_company_details_to(spark: SparkSession, root: str, out_path: str) -> str:
    """Store the company details table (one row per URL) as Parquet at ``out_path``."""
    t = _detail_table(spark, root)
    out = t.select(
        "url",
        "fetch_id",
        "parsed",
        F.col("details.slug.current").alias("slug"),
        F.col("details.website").alias("website"),
        F.when(F.col("details.board").isNotNull(), F.size(F.col("details.board"))).alias("n_board"),
        F.col("details.detailedDescription").alias("description"),
    )
    out.write.mode("errorifexists").parquet(out_path)
    return out_path


def flatten_company_details(spark: SparkSession, root: str) -> DataFrame:
    """The company details table, stored for reuse and read back."""
    return spark.read.parquet(flatten_company_details_to(spark, root, fresh_dir(spark, "company-details")))


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per fetched URL of each kind: number of fetches, the response that counts, last status."""
    parts = []
    for kind, table in (("detail", "detail_responses"), ("fund", "fund_responses")):
        h = lookups.fetch_history(_responses(spark, root, table))
        parts.append(h.select(F.lit(kind).alias("kind"), "url", "n_fetches", "ok_fetch_id", "last_status"))
    return parts[0].unionByName(parts[1])


def _response_state(spark: SparkSession, root: str, kind: str, table: str, payload_path: str) -> DataFrame:
    """Per URL of a response table: has any row, has a 200 row, latest 200 parses, payload non-null."""
    resp = _responses(spark, root, table)
    history = lookups.fetch_history(resp).select("url", F.col("ok_fetch_id").isNotNull().alias("has_ok"))
    latest = lookups.latest_ok_responses(resp)
    payload = F.get_json_object(F.col("body"), payload_path)
    state = latest.select(
        F.col("url").alias("__u"),
        is_json_object_text(F.col("body")).alias("parses"),
        (payload.isNotNull() & (payload != "null")).alias("has_payload"),
    )
    joined = history.join(state, history["url"] == state["__u"], "left").drop("__u")
    return joined.select(F.lit(kind).alias("kind"), "url", "has_ok", "parses", "has_payload")


def failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Lookup URLs the companies need whose response is missing, failed, unparsable or empty."""
    needed = lookups.needed_urls(read_company_nodes(spark, root)).groupBy("kind", "url").agg(F.count("*").alias("n_needed"))
    states = _response_state(spark, root, "detail", "detail_responses", schemas.DETAIL_PAYLOAD_PATH).unionByName(
        _response_state(spark, root, "fund", "fund_responses", schemas.FUND_PAYLOAD_PATH)
    )
    joined = needed.join(states, ["kind", "url"], "left")
    reason = (
        F.when(F.col("has_ok").isNull(), F.lit("no_response"))
        .when(~F.col("has_ok"), F.lit("http_error"))
        .when(~F.col("parses"), F.lit("unparsable"))
        .when(~F.col("has_payload"), F.lit("null_payload"))
    )
    return joined.select("kind", "url", reason.alias("reason"), "n_needed").where(F.col("reason").isNotNull())


def board_members(spark: SparkSession, root: str) -> DataFrame:
    """One row per board member of every company detail page, with role and name."""
    t = _detail_table(spark, root).where(F.col("parsed"))
    members = t.select("url", F.posexplode(F.col("page.board")).alias("member_pos", "m"))
    return members.select(
        "url",
        F.col("member_pos").cast("int").alias("member_pos"),
        F.col("m.title").alias("role"),
        F.coalesce(F.col("m.name"), F.col("m.person.title")).alias("name"),
    )


def fund_catalog_to(spark: SparkSession, root: str, out_path: str) -> str:
    """Store the fund catalog table (one row per fetched fund URL) as Parquet."""
    t = _fund_table(spark, root).where(F.col("parsed") & F.col("record").isNotNull())
    out = t.select(
        "url",
        F.col("record.path").alias("path"),
        F.col("record.title").alias("title"),
        F.col("record.currency").alias("currency"),
        F.col("record.launchDate").alias("launch_date"),
        F.col("record.size").alias("size"),
        F.col("record.status").alias("status"),
        F.col("record.email").alias("email"),
    )
    out.write.mode("errorifexists").parquet(out_path)
    return out_path


def fund_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The fund catalog table, stored for reuse and read back."""
    return spark.read.parquet(fund_catalog_to(spark, root, fresh_dir(spark, "fund-catalog")))


def unwrap_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The fund payload of every successful fund response, as typed columns."""
    envelope = schemas.schema_at_path(schemas.FUND_PAYLOAD_PATH, schemas.FUND_DATA)
    resp = _responses(spark, root, "fund_responses").where(F.col("status") == 200)
    resp = resp.where(is_json_object_text(F.col("body")))
    out = with_parsed_json(resp, "body", envelope, "__doc").select(
        "fetch_id", "url", F.col("__doc.result.data.sanityFund").alias("r")
    )
    cols = [F.col(f"r.{f}").alias("launch_date" if f == "launchDate" else f) for f in schemas.FUND_DATA_FIELDS]
    return out.select("fetch_id", "url", F.col("r").isNotNull().alias("has_payload"), *cols)


def serialize_json(spark: SparkSession, root: str) -> DataFrame:
    """Fund records of successful responses as compact, HTML-escaped JSON text."""
    envelope = schemas.schema_at_path(schemas.FUND_PAYLOAD_PATH, schemas.FUND_DATA)
    resp = _responses(spark, root, "fund_responses").where(F.col("status") == 200)
    resp = resp.where(is_json_object_text(F.col("body")))
    rec = parse_json(exact_numbers("body"), envelope)["result"]["data"]["sanityFund"]
    return resp.select("fetch_id", serialize_json_expr(rec).alias("json"))



def lookup_details(spark: SparkSession, root: str) -> DataFrame:
    """Every company node with its detail record (null without path, response or page)."""
    nodes = read_company_nodes(spark, root)
    out = lookups.lookup_details(nodes, _detail_table(spark, root), path_col="path", out_col="details")
    return out.select("page_id", F.col("_id").alias("company_id"), "path", "details")


def lookup_array_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every company node with each fund link replaced by its fund record or a stub."""
    nodes = read_company_nodes(spark, root)
    nodes = nodes.select("page_id", "pos", "_id", "fund")
    out = lookups.lookup_array_elements(nodes, ["page_id", "pos"], "fund", _fund_table(spark, root))
    return out.select("page_id", F.col("pos").cast("int").alias("pos"), F.col("_id").alias("company_id"), "fundData")


def broadcast_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The fund title of every fund link, from a unique-key table; fails on duplicate keys."""
    nodes = read_company_nodes(spark, root)
    links = nodes.select("page_id", F.col("_id").alias("company_id"), F.posexplode("fund").alias("pos", "link"))
    links = links.select("page_id", "company_id", F.col("pos").cast("int").alias("pos"), F.col("link.path").alias("link_path"))
    envelope = schemas.schema_at_path(schemas.FUND_PAYLOAD_PATH, schemas.FUND_DATA)
    resp = _responses(spark, root, "fund_responses").where(F.col("status") == 200)
    parsed = with_parsed_json(resp, "body", envelope, "__doc")
    side = parsed.select(F.col("__doc.result.data.sanityFund").alias("r")).where(F.col("r").isNotNull()).select(
        F.col("r.path").alias("key"), F.col("r.title").alias("value")
    )
    key = F.when(F.col("link_path") != "", F.col("link_path"))
    return joins.broadcast_lookup(links, key, side, "key", "value", "fund_title")


def fund_link_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often each fund path is linked, by how many companies, and whether it resolves."""
    nodes = read_company_nodes(spark, root)
    links = nodes.select(F.col("_id").alias("company_id"), F.explode("fund").alias("link")).select(
        "company_id", F.col("link.path").alias("path")
    ).where(F.col("path").isNotNull() & (F.col("path") != ""))
    usage = links.groupBy("path").agg(
        F.count("*").alias("n_links"), F.count_distinct(F.col("company_id")).alias("n_companies")
    )
    resolved = _fund_table(spark, root).where(F.col("parsed") & F.col("record").isNotNull()).select(
        F.col("url").alias("__u"), F.lit(True).alias("__ok")
    )
    joined = usage.join(resolved, lookup_url(F.col("path")) == F.col("__u"), "left")
    return joined.select("path", "n_links", "n_companies", F.coalesce(F.col("__ok"), F.lit(False)).alias("resolved"))


def enrichment_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: companies, and how many got an organization, a detail page and funds.

    Organization matches are tested against distinct name keys (semi joins), so a popular
    name never multiplies rows here.
    """
    nodes = read_company_nodes(spark, root)
    orgs = read_organizations(spark, root)
    # Only organization names that some title matches are kept (a broadcast-checked semi
    # join against the titles), so the full set of organization names is never shuffled.
    present = joins.semi_join_ignore_case(orgs, "name", nodes, "title")
    keys = present.select(F.lower(F.col("name")).alias("__k")).distinct()
    matched_flag = nodes.select("page_id", "pos", F.lower(F.col("title")).alias("__t")).join(
        keys, F.col("__t") == F.col("__k"), "left_semi"
    ).select("page_id", "pos", F.lit(1).alias("matched"))
    details = _detail_table(spark, root).where(F.col("parsed")).select(F.col("url").alias("__du"), F.lit(1).alias("has_details"))
    with_flags = nodes.join(matched_flag, ["page_id", "pos"], "left").join(
        details, lookup_url(F.col("path")) == F.col("__du"), "left"
    )
    per_node = with_flags.select(
        "page_id", "pos", "listing", "matched", "has_details", F.coalesce(F.size("fund"), F.lit(0)).alias("n_links")
    )
    per_node = per_node.withColumn("n_links", F.greatest(F.col("n_links"), F.lit(0)))
    funds = _fund_table(spark, root).where(F.col("parsed") & F.col("record").isNotNull()).select(
        F.col("url").alias("__fu")
    )
    links = nodes.select("listing", F.explode("fund").alias("link")).select(
        "listing", lookup_url(F.col("link.path")).alias("u")
    )
    resolved = links.join(funds, F.col("u") == F.col("__fu"), "left_semi").groupBy("listing").agg(
        F.count("*").alias("n_links_resolved")
    )
    summary = per_node.groupBy("listing").agg(
        F.count("*").alias("n_companies"),
        F.count("matched").alias("n_matched"),
        F.count("has_details").alias("n_details"),
        F.sum("n_links").cast("bigint").alias("n_links"),
    )
    out = summary.join(resolved, "listing", "left")
    return out.select(
        "listing", "n_companies", "n_matched", "n_details", "n_links",
        F.coalesce(F.col("n_links_resolved"), F.lit(0)).cast("bigint").alias("n_links_resolved"),
    )


def fetch_json_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every distinct detail and fund URL the companies need, once, into a stored table.

    Returns ``fetch_id, url, status, fetched_at, body, error``; a URL that could not be reached has
    a null status and the error text.
    """
    urls = lookups.needed_urls(read_company_nodes(spark, root))
    return fetch.fetch_json_by_url(spark, urls, fresh_dir(spark, "responses"), attempts=1)
