"""Removal of passages of lines that an earlier document, or the same one, already holds.

Every three consecutive lines form a window (lines without a word are skipped over). A
window whose lines also occur earlier, in order of document id and position, is removed
with all the lines it covers; overlapping windows merge, so a repeated passage of any
length of three lines or more goes as a whole and its first occurrence stays.

Only built-in functions are used. First occurrences come from one aggregation with
partial sums; only windows that repeat are stored and joined back, and that join can be
split by adaptive execution when one passage is in a large share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.llm.columns import has_word, let
from spark_enrich.operators.joins import bounded_broadcast
from spark_enrich.operators.storage import store


def _content_lines(text: Column) -> Column:
    """Positions and texts of the lines that hold a word."""
    return F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
                    lambda e: has_word(e["line"]))


def _windows(text: Column, size: int) -> Column:
    """A 128-bit hash for each window of ``size`` consecutive content lines."""

    def hashed(lines: Column) -> Column:
        def one(i: Column) -> Column:
            window = F.slice(lines, i, size)
            return F.struct(F.xxhash64(window).alias("h1"), F.xxhash64(F.lit(1), window).alias("h2"))

        return F.when(F.size(lines) >= size, F.transform(F.sequence(F.lit(1), F.size(lines) - (size - 1)), one))

    return let(F.transform(_content_lines(text), lambda e: e["line"]), hashed)


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 3) -> DataFrame:
    """``id, text_hash, removed``: for each document that loses lines, their numbers among its content lines."""
    text = F.col(f"`{text_col}`")
    found = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(_windows(text, window)).alias("start", "w"))
    found = found.select("id", "text_hash", "start", "w.h1", "w.h2")
    firsts = found.groupBy("h1", "h2").agg(F.min(F.struct("id", "text_hash", "start")).alias("first"), F.count("*").alias("n"))
    firsts = store(firsts.where("n > 1").drop("n"), "repeated-line-windows")
    later = found.join(firsts, ["h1", "h2"]).where(F.struct("id", "text_hash", "start") > F.col("first"))
    # A passage that repeats at once overlaps its own first occurrence, of which no line goes.
    same = F.col("id").eqNullSafe(F.col("first.id")) & F.col("text_hash").eqNullSafe(F.col("first.text_hash"))
    start = F.when(same, F.greatest("start", F.col("first.start") + window)).otherwise(F.col("start"))
    covered = F.flatten(F.collect_list(F.sequence(start, F.col("start") + (window - 1))))
    return later.groupBy("id", "text_hash").agg(F.array_distinct(covered).alias("removed"))


def _remaining(text: Column, removed: Column) -> Column:
    """``text`` without the content lines numbered in ``removed``; its other lines stay as they are."""

    def cut(lines: Column) -> Column:
        gone = let(_content_lines(text), lambda content: F.transform(removed, lambda i: F.get(content, i)["at"]))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    return let(F.split(text, "\n"), cut)


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 3) -> DataFrame:
    """``doc`` (the row as a struct), ``new_text`` and ``n_removed_lines`` for every row of ``docs``.

    A text with fewer than ``window`` content lines, an empty and a null text stay as they
    are. Rows with equal id and text count as one document: neither makes the other lose
    lines. Rows without an id come first in the order.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.col(f"`{id_col}`").alias("doc_key"), F.xxhash64(text).alias("doc_hash"))
    cuts, _ = bounded_broadcast(repeated_lines(docs, id_col=id_col, text_col=text_col, window=window), name="repeated-lines")
    joined = rows.join(cuts, F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("doc_hash") == F.col("text_hash")), "left")
    text = F.col("doc")[text_col]
    return joined.select(
        "doc",
        F.when(F.col("removed").isNull(), text).otherwise(_remaining(text, F.col("removed"))).alias("new_text"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed_lines"))
