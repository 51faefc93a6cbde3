"""Input tables stored as Parquet, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` under ``root``, projecting ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan over at least as many partitions as there are cores.

    JSON text is costly to parse relative to its size on disk, and a small file (one row
    group) is otherwise read, and parsed, by a single task. Inputs that already come in
    enough partitions, as any large table does, are returned unchanged, so no shuffle is
    added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
