"""A keyed snapshot table kept as versioned Parquet folders.

Each merge reads the newest version, combines it with a batch of updates, keeps the
latest row per key and writes the result as the next version. Readers always see a
complete version; a failed merge leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest version of the snapshot at ``path`` and its number (0 when none)."""
    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None, 0
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None, 0
    return versions.where(F.col("version") == newest).drop("version"), int(newest)


def merge_snapshot(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    *,
    key_cols: tuple[str, ...] = ("company_id", "listing"),
    order_cols: tuple[str, ...] = ("fetched_at", "page_id", "pos"),
    count_col: str = "n_versions",
) -> DataFrame:
    """Merge ``updates`` into the snapshot at ``path`` and return the new version.

    Per key the row with the largest ``order_cols`` wins; ``count_col`` is summed, so it
    counts every version seen across merges. One aggregation with partial aggregation,
    so a key with very many versions never gathers them in one task.
    """
    current, version = read_snapshot(spark, path)
    combined = updates if current is None else current.unionByName(updates.select(*current.columns))
    value_cols = [c for c in combined.columns if c not in key_cols and c != count_col]
    merged = combined.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order_cols])).alias("__v"),
        F.sum(F.col(count_col)).cast("bigint").alias(count_col),
    )
    out = merged.select(*key_cols, *[F.col(f"__v.{c}").alias(c) for c in value_cols], count_col)
    target = f"{path.rstrip('/')}/version={version + 1}"
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
