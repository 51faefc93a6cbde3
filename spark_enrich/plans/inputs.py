"""The typed inputs every job starts from: company nodes, organizations, funding rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich import schemas
from spark_enrich.operators import records
from spark_enrich.operators.storage import store
from spark_enrich.sources.tables import read_table, spread

PAGE_COLUMNS = ["page_id", "listing", "fetched_at"]


def company_nodes(pages: DataFrame) -> DataFrame:
    """One row per company node of each listing page that parses, duplicates kept.

    Columns: ``page_id, listing, fetched_at, pos`` and the company fields of
    :data:`schemas.COMPANY` (``_id``, ``title``, ``fund``...), read by exact name.
    """
    keep = [c for c in PAGE_COLUMNS if c in pages.columns]
    nodes = records.explode_json_path(
        pages, "body", schemas.LISTING_NODES_PATH, schemas.COMPANY, keep=keep, element_col="node"
    )
    return nodes.select(*keep, "pos", *[F.col(f"node.{f}").alias(f) for f in schemas.COMPANY_FIELDS])


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The listing page table, spread over at least as many partitions as there are cores.

    A page holds up to thousands of company nodes in one JSON document, so the page table
    is small in rows but heavy to parse (see :func:`spread`).
    """
    return spread(read_table(spark, root, "company_pages", "page_id", "listing", "fetched_at", "body"))


def page_files(spark: SparkSession, current: list[str], divested: list[str]) -> DataFrame:
    """Listing pages from files that hold one JSON document each, plain or gzip (``.gz``).

    The rows have the columns of the page table; a page's id is a hash of its listing and
    path, so it is the same in every run. A file named twice in a listing counts once.
    """

    def listing(paths: list[str], name: str) -> DataFrame:
        return spark.read.text(sorted(set(paths)), wholetext=True).select(
            F.xxhash64(F.lit(name), F.col("_metadata.file_path")).alias("page_id"), F.lit(name).alias("listing"),
            F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("body"))

    listings = [(current, schemas.LISTING_CURRENT), (divested, schemas.LISTING_DIVESTED)]
    parts = [listing(paths, name) for paths, name in listings if paths]
    if not parts:
        raise ValueError("no page files given")
    return spread(store(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), "pages"))


def page_lines(current: DataFrame, divested: DataFrame) -> DataFrame:
    """Listing pages from text lines that hold one JSON document each, with the columns of the page table."""
    pages = current.select(F.lit(schemas.LISTING_CURRENT).alias("listing"), F.col("line").alias("body")).unionByName(
        divested.select(F.lit(schemas.LISTING_DIVESTED).alias("listing"), F.col("line").alias("body")))
    numbered = pages.select(F.monotonically_increasing_id().alias("page_id"), "listing", F.current_timestamp().alias("fetched_at"), "body")
    return spread(store(numbered, "pages"))


def read_company_nodes(spark: SparkSession, root: str) -> DataFrame:
    return company_nodes(read_pages(spark, root))


def tagged_companies(pages: DataFrame) -> DataFrame:
    """Current and divested companies as one bag, ``isDivestment`` set from the listing.

    Each listing is read as its own source, tagged with its constant (replacing any
    ``isDivestment`` in the node) and the two are concatenated, duplicates kept. Pages of
    the divestments listing give ``'true'``; every other page gives ``'false'``.
    """
    divested = F.coalesce(F.col("listing") == schemas.LISTING_DIVESTED, F.lit(False))
    current = records.tag_source(company_nodes(pages.where(~divested)), "isDivestment", "false")
    sold = records.tag_source(company_nodes(pages.where(divested)), "isDivestment", "true")
    return records.union_all(current, sold)


def read_tagged_companies(spark: SparkSession, root: str) -> DataFrame:
    return tagged_companies(read_pages(spark, root))


def organizations(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Organization records of the export lines that are JSON objects; repeats kept."""
    return records.parsed_objects(lines, "line", schemas.ORGANIZATION, keep=keep if keep is not None else [])


def read_organizations(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    cols = ["line"] + [c for c in (keep or []) if c != "line"]
    return organizations(spread(read_table(spark, root, "org_lines", *cols)), keep=keep)


def funding_rounds(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Funding-round records of the export lines that are JSON objects; repeats kept."""
    return records.parsed_objects(lines, "line", schemas.FUNDING, keep=keep if keep is not None else [])


def read_funding_rounds(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    cols = ["line"] + [c for c in (keep or []) if c != "line"]
    return funding_rounds(spread(read_table(spark, root, "funding_lines", *cols)), keep=keep)
