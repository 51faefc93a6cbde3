"""Column expressions and table helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than these six ASCII separators.
SEPARATORS = " \t\n\x0b\f\r"
_SEPARATOR_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATOR_RUN), "")


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(SEPARATORS)) != ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside a lambda a plain column expression would be computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` as one struct column ``doc`` beside ``columns``, so no added name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       *[c.alias(name) for name, c in columns.items()])
