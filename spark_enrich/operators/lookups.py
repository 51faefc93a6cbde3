"""Lookups against stored HTTP responses: detail pages and fund pages.

A response table has ``fetch_id, url, status, fetched_at, body`` with retries and
repeats. The response that counts for a URL is its status-200 row with the latest
``fetched_at`` (ties: larger ``fetch_id``). Lookups are set-based joins on the lookup URL
instead of one request per company.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich import schemas
from spark_enrich.functions.json import is_json_object_text, with_parsed_json
from spark_enrich.functions.text import fallback_record, flatten_rich_text, lookup_url
from spark_enrich.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast

_RECENCY = ("fetched_at", "fetch_id")


def _latest(cols: list[str]) -> Column:
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in _RECENCY]))


def needed_urls(companies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``kind, url`` of every detail page (``detail``) and fund link (``fund``) of company nodes, repeats kept.

    The columns ``keep`` of the companies come first.
    """
    detail = companies.select(*keep, F.lit("detail").alias("kind"), lookup_url(F.col("path")).alias("url"))
    fund = companies.select(*keep, F.explode("fund").alias("link")).select(
        *keep, F.lit("fund").alias("kind"), lookup_url(F.col("link.path")).alias("url"))
    return detail.unionByName(fund).where(F.col("url").isNotNull())


def latest_ok_responses(responses: DataFrame) -> DataFrame:
    """One row per URL with a status-200 response: ``url, fetch_id, body`` of the latest.

    A partial aggregation keeps one candidate per URL and partition before the shuffle,
    so retries of a URL never pile up in one task.
    """
    ok = responses.where(F.col("status") == 200)
    latest = ok.groupBy("url").agg(_latest(["fetch_id", "body"]).alias("r"))
    return latest.select("url", F.col("r.fetch_id").alias("fetch_id"), F.col("r.body").alias("body"))


def fetch_history(responses: DataFrame) -> DataFrame:
    """Per URL: ``n_fetches``, ``ok_fetch_id`` (latest 200, or null) and ``last_status``."""
    ok_id = F.max_by(
        F.when(F.col("status") == 200, F.col("fetch_id")),
        F.when(F.col("status") == 200, F.struct(*[F.col(c) for c in _RECENCY])),
    )
    return responses.groupBy("url").agg(
        F.count("*").alias("n_fetches"),
        ok_id.alias("ok_fetch_id"),
        F.max_by(F.col("status"), F.struct(*[F.col(c) for c in _RECENCY])).alias("last_status"),
    )


def detail_pages(latest: DataFrame) -> DataFrame:
    """Detail records from the chosen responses: ``url, fetch_id, parsed, page, details``.

    ``page`` is ``result.data.sanityCompanyPage`` read with the raw detail schema;
    ``parsed`` is false (and ``page``, ``details`` null) when the body does not parse or
    the page is null. ``details`` keeps slug, website and board, and flattens the rich
    text into ``detailedDescription``.
    """
    envelope = schemas.schema_at_path(schemas.DETAIL_PAYLOAD_PATH, schemas.DETAILS_RAW)
    parsed = with_parsed_json(latest, "body", envelope, "__doc")
    with_page = parsed.select("url", "fetch_id", F.col("__doc.result.data.sanityCompanyPage").alias("page"))
    details = F.struct(
        F.col("page.slug").alias("slug"),
        F.col("page.website").alias("website"),
        F.col("page.board").alias("board"),
        flatten_rich_text(F.col("page._rawBody")).alias("detailedDescription"),
    )
    return with_page.select(
        "url",
        "fetch_id",
        F.col("page").isNotNull().alias("parsed"),
        "page",
        F.when(F.col("page").isNotNull(), details).alias("details"),
    )


def fund_records(latest: DataFrame) -> DataFrame:
    """Fund records from the chosen responses: ``url, fetch_id, parsed, record``.

    ``parsed`` is true when the body is a JSON object; ``record`` is
    ``result.data.sanityFund`` read with the fund schema, null for a null payload.
    """
    envelope = schemas.schema_at_path(schemas.FUND_PAYLOAD_PATH, schemas.FUND_DATA)
    parsed = with_parsed_json(latest, "body", envelope, "__doc")
    return parsed.select(
        "url",
        "fetch_id",
        is_json_object_text(F.col("body")).alias("parsed"),
        F.col("__doc.result.data.sanityFund").alias("record"),
    )


def lookup_details(
    companies: DataFrame,
    details_table: DataFrame,
    *,
    path_col: str = "path",
    out_col: str = "organisationDetails",
) -> DataFrame:
    """Attach each company's detail record by the lookup URL of its path.

    Null when the path is null or empty, when the URL has no usable response, or when the
    page is null. A left join on the URL; the details table has one row per URL.
    Companies without a URL get keys that no URL has, so they spread over all tasks.
    """
    table = details_table.select(F.col("url").alias("__durl"), F.col("details").alias("__details"))
    spread = F.concat(F.lit("\0"), F.pmod(F.xxhash64(*companies.columns), F.lit(4096)).cast("string"))
    keyed = companies.withColumn("__url", F.coalesce(lookup_url(F.col(path_col)), spread))
    joined = keyed.join(table, F.col("__url") == F.col("__durl"), "left")
    return joined.select(*[F.col(c) for c in companies.columns], F.col("__details").alias(out_col))


def lookup_array_elements(
    companies: DataFrame,
    id_cols: list[str],
    links_col: str,
    fund_table: DataFrame,
    *,
    out_col: str = "fundData",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Replace every link of an array column by its fund record, keeping order and repeats.

    For each link: a non-empty path whose URL has a parsable response gives that response's
    record (null for a null payload); a null or empty path, a missing response or an
    unparsable body gives a stub with only the link's title. A null array gives null and an
    empty one ``[]``. ``id_cols`` must identify a company row uniquely. The other columns
    are kept, and ``links_col`` is replaced by ``out_col``.

    The links are exploded with their positions next to the company's columns, resolved
    with one join against the fund table (broadcast after its size is checked), and
    regrouped per company in a single aggregation that carries the company's columns, so
    no second pass over the companies and no join back are needed. A group is one
    company's own link array, so its size is bounded by a single input row.
    """
    table = fund_table.select(
        F.col("url").alias("__furl"), F.col("parsed").alias("__fparsed"), F.col("record").alias("__frec")
    )
    table, _ = bounded_broadcast(table, max_broadcast_bytes, name="fund-table")
    others = [c for c in companies.columns if c not in id_cols and c != links_col]
    links = companies.select(
        "*", F.posexplode_outer(F.col(links_col)).alias("__lpos", "__link")
    ).withColumn("__lurl", lookup_url(F.col("__link.path")))
    resolved = links.join(table, F.col("__lurl") == F.col("__furl"), "left")
    missed = F.col("__lurl").isNull() | F.col("__furl").isNull() | ~F.coalesce(F.col("__fparsed"), F.lit(False))
    element = F.when(missed, fallback_record(F.col("__link.title"))).otherwise(F.col("__frec"))
    item = F.when(F.col("__lpos").isNotNull(), F.struct(F.col("__lpos"), element.alias("e")))
    grouped = resolved.groupBy(*id_cols).agg(
        *[F.first(F.col(c)).alias(c) for c in others],
        F.first(F.col(links_col).isNull()).alias("__null_links"),
        F.sort_array(F.collect_list(item)).alias("__items"),
    )
    elements = F.transform(F.col("__items"), lambda x: x["e"])
    value = F.when(F.col("__null_links"), F.lit(None)).otherwise(elements)
    ordered = [c for c in companies.columns if c != links_col]
    return grouped.select(*[F.col(c) for c in ordered], value.alias(out_col))
