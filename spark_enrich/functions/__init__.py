"""Column expressions shared by the operators and jobs."""

from spark_enrich.functions.json import (
    html_escape_json,
    is_blank,
    is_json_object_text,
    parse_json,
    serialize_json,
)
from spark_enrich.functions.text import (
    fallback_record,
    flatten_rich_text,
    jaccard,
    lookup_url,
    normalize_name,
    trigrams,
)

__all__ = [
    "flatten_rich_text",
    "html_escape_json",
    "is_blank",
    "is_json_object_text",
    "jaccard",
    "lookup_url",
    "normalize_name",
    "parse_json",
    "serialize_json",
    "trigrams",
]
