"""Text expressions: lookup URLs, rich-text flattening, name forms and trigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_enrich import schemas
from spark_enrich.functions.names import normalize_name_udf


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup_url(
    path: Column | str,
    prefix: str = schemas.LOOKUP_URL_PREFIX,
    suffix: str = schemas.LOOKUP_URL_SUFFIX,
) -> Column:
    """``prefix || path || suffix`` with the path inserted verbatim.

    Null for a null or empty path, never the text ``null``. No URL encoding and no
    slashes are added or removed.
    """
    p = _col(path)
    return F.when(p.isNotNull() & (p != F.lit("")), F.concat(F.lit(prefix), p, F.lit(suffix)))


def flatten_rich_text(blocks: Column | str) -> Column:
    """Join the span texts of rich-text blocks into one description.

    Children of every block are taken in order; only children of ``_type`` exactly
    ``span`` with non-null text count. Each ``\\n`` becomes one space (``\\r`` stays), the
    texts are joined by single spaces, and empty spans still add their separator.
    A null array gives null, an array without spans gives ``''``; null blocks and
    blocks with null children are skipped.
    """
    b = _col(blocks)
    children = F.filter(F.transform(b, lambda blk: blk["children"]), lambda ch: ch.isNotNull())
    spans = F.filter(F.flatten(children), lambda c: (c["_type"] == F.lit("span")) & c["text"].isNotNull())
    texts = F.transform(spans, lambda c: F.replace(c["text"], F.lit("\n"), F.lit(" ")))
    return F.when(b.isNotNull(), F.array_join(texts, " "))


def fallback_record(title: Column | str, schema: T.StructType = schemas.FUND_DATA) -> Column:
    """A record of ``schema`` with only ``title`` set and every other field null."""
    t = _col(title)
    fields = [
        (t.cast(f.dataType) if f.name == "title" else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields
    ]
    return F.struct(*fields)


def normalize_name(name: Column | str) -> Column:
    """Accent-, case-, punctuation- and space-insensitive form of a name.

    Decompose (NFKD), drop combining marks, lower-case, replace every run of characters
    that are not letters or digits by one space, and trim. ``Colisée`` and ``Colisee``
    share ``colisee``; ``AM-Pharma`` and ``AM Pharma`` share ``am pharma``.

    Unicode decomposition has no built-in SQL function, so this runs as a vectorized
    pandas UDF; apply it to distinct names where possible.
    """
    return normalize_name_udf(_col(name))


def trigrams(form: Column | str) -> Column:
    """The set of character 3-grams of a string; a string shorter than 3 is its own gram."""
    s = _col(form)
    n = F.char_length(s)
    grams = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(s, i, 3))
    return F.when(s.isNull(), F.lit(None)).when(n < 3, F.array(s)).otherwise(F.array_distinct(grams))


def jaccard(a: Column | str, b: Column | str) -> Column:
    """Jaccard index of two sets given as arrays of distinct values."""
    x, y = _col(a), _col(b)
    return F.size(F.array_intersect(x, y)).cast("double") / F.size(F.array_union(x, y)).cast("double")
