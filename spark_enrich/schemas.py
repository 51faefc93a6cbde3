"""Explicit schemas of the records the jobs read and write.

Every scalar is a nullable string: numbers, dates and flags are kept as the text the
sources carry. Field order is significant, because JSON output follows it.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


FUND_LINK = T.StructType(_strings("path", "title"))

ORGANIZATION_FIELDS = (
    "uuid",
    "name",
    "homepage_url",
    "country_code",
    "city",
    "founded_on",
    "short_description",
    "employee_count",
    "num_funding_rounds",
    "last_funding_on",
    "total_funding_usd",
)
ORGANIZATION = T.StructType(_strings(*ORGANIZATION_FIELDS))

FUNDING_FIELDS = ("uuid", "org_uuid", "org_name", "investor_count", "announced_on", "investment_type")
FUNDING = T.StructType(_strings(*FUNDING_FIELDS))

# A company node of a listing page, in the order its JSON form is written.
COMPANY = T.StructType(
    _strings("isDivestment", "_id", "country", "entryDate", "exitDate")
    + [T.StructField("fund", T.ArrayType(FUND_LINK))]
    + _strings("path", "promotedSdg")
    + [T.StructField("sdg", T.ArrayType(T.StructType([])))]
    + _strings("sector", "title", "topic")
    + [T.StructField("organizationData", ORGANIZATION)]
)
COMPANY_FIELDS = tuple(f.name for f in COMPANY.fields)

FUND_DATA_FIELDS = (
    "path",
    "title",
    "preamble",
    "currency",
    "email",
    "heading",
    "indexing",
    "launchDate",
    "size",
    "status",
)
FUND_DATA = T.StructType(_strings(*FUND_DATA_FIELDS))

PERSON = T.StructType(_strings("title"))
BOARD_MEMBER = T.StructType(_strings("title", "name") + [T.StructField("person", PERSON)])
SLUG = T.StructType(_strings("current"))
CHILD = T.StructType(_strings("_type", "text"))
BLOCK = T.StructType([T.StructField("children", T.ArrayType(CHILD))])

DETAILS_RAW = T.StructType(
    [
        T.StructField("slug", SLUG),
        T.StructField("website", T.StringType()),
        T.StructField("board", T.ArrayType(BOARD_MEMBER)),
        T.StructField("_rawBody", T.ArrayType(BLOCK)),
    ]
)
DETAILS = T.StructType(
    [
        T.StructField("slug", SLUG),
        T.StructField("website", T.StringType()),
        T.StructField("board", T.ArrayType(BOARD_MEMBER)),
        T.StructField("detailedDescription", T.StringType()),
    ]
)

# The enriched company, in output field order. ``fund`` is replaced by ``fundData``.
ENRICHED_COMPANY_FIELDS = (
    "isDivestment",
    "_id",
    "country",
    "entryDate",
    "exitDate",
    "path",
    "promotedSdg",
    "sdg",
    "sector",
    "title",
    "topic",
)

# JSON paths of the arrays and payloads inside the documents.
LISTING_NODES_PATH = "$.result.data.allSanityCompanyPage.nodes"
DETAIL_PAYLOAD_PATH = "$.result.data.sanityCompanyPage"
FUND_PAYLOAD_PATH = "$.result.data.sanityFund"

# Lookup URL of a company or fund path: prefix || path || suffix.
LOOKUP_URL_PREFIX = "https://portal.example/page-data"
LOOKUP_URL_SUFFIX = "page-data.json"

# Listing names of the page table. Pages of the divested listing are tagged
# isDivestment 'true'; all other pages 'false'.
LISTING_CURRENT = "portfolio"
LISTING_DIVESTED = "divestments"


def path_segments(path: str) -> list[str]:
    """Split a dotted JSON path such as ``$.a.b.c`` into its field names.

    Only plain dotted paths are supported; wildcards, filters, recursive descent and
    bracket syntax are rejected with a clear error rather than silently matching nothing.
    """
    if not path.startswith("$."):
        raise ValueError(f"JSON path must start with '$.': {path!r}")
    parts = path[2:].split(".")
    for p in parts:
        if not p or any(ch in p for ch in "[]*?@()'\" "):
            raise ValueError(f"only dotted JSON paths of plain field names are supported: {path!r}")
    return parts


def schema_at_path(path: str, leaf: T.DataType) -> T.StructType:
    """Nest ``leaf`` under the fields of a dotted JSON path.

    ``schema_at_path("$.a.b", T.StringType())`` is ``struct<a: struct<b: string>>``.
    """
    parts = path_segments(path)
    node: T.DataType = leaf
    for name in reversed(parts):
        node = T.StructType([T.StructField(name, node)])
    assert isinstance(node, T.StructType)
    return node
