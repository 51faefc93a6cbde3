"""Stored intermediate tables: lineage cuts and bounded size checks.

A stored table is written as Parquet under the shared work folder (the cluster's
``spark.checkpoint.dir``) and read back, so later stages read stored rows instead of
recomputing the plan above, and a lost executor only costs the tasks of the stage it was
running. :func:`fits_in` then decides from the stored rows whether a table is small
enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_enrich.session import fresh_dir

# Counted for every row beside its values.
ROW_OVERHEAD_BYTES = 16


def _approx_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(8)


def row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory size of a row: string bytes, JSON size of nested values, 8 otherwise."""
    total = F.lit(ROW_OVERHEAD_BYTES)
    for field in df.schema.fields:
        total = total + _approx_bytes(field)
    return total


def store(df: DataFrame, name: str, *, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in a new folder under the shared work folder and read it back."""
    target = path or fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def fits_in(df: DataFrame, max_bytes: int) -> bool:
    """Whether the stored table ``df`` holds at most ``max_bytes`` (by :func:`row_bytes`).

    One plain aggregate: every task adds up its own rows and sends a single number on.
    """
    return (df.agg(F.sum(row_bytes(df))).first()[0] or 0) <= max_bytes
