"""Stored tables that grow by refreshes, each rewriting only what it touches.

Rows lie in buckets by a hash of their key. A refresh reads the buckets of the keys it
changes, writes them anew into folders of its own and then adds one row to the list of
commits, which names the folder of every bucket. Readers follow the last commit, so they
see all tables of one refresh or none, and a refresh that fails leaves the one before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_enrich.session import fresh_dir

_COMMIT = "refresh long, folders map<string, string>"


class KeyedTables:
    """The tables under ``path`` as of the last commit, and the changes of the next."""

    def __init__(self, spark: SparkSession, path: str, *, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        try:
            last = spark.read.schema(_COMMIT).parquet(f"{self.path}/commits").orderBy(F.desc("refresh")).first()
        except AnalysisException:
            last = None
        self.refresh = last["refresh"] + 1 if last else 1
        # Folder of each bucket by "table/bucket"; at most one entry for each table and bucket.
        self.folders: dict[str, str] = dict(last["folders"]) if last else {}

    def bucket(self, *key: str | Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame, *key: str | Column) -> list[int]:
        return [r[0] for r in rows.select(self.bucket(*key)).distinct().collect()]

    def read(self, table: str, schema, buckets: list[int] | None = None) -> DataFrame:
        """The rows of ``table``, only those in ``buckets`` if given; empty before the first refresh."""
        wanted = range(self.buckets) if buckets is None else buckets
        paths = [self.folders[f"{table}/{b}"] for b in wanted if f"{table}/{b}" in self.folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, table: str, rows: DataFrame, *key: str | Column) -> DataFrame:
        """Replace the buckets that ``rows`` belong to; the caller has added what else they held."""
        folder = f"{self.path}/{table}/{fresh_dir(self.spark, 'refresh').rsplit('/', 1)[1]}"
        placed = rows.withColumn("bucket", self.bucket(*key)).hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(f"{_ddl(rows)}, bucket int").parquet(folder)
        for row in written.select("bucket").distinct().collect():
            self.folders[f"{table}/{row[0]}"] = f"{folder}/bucket={row[0]}"
        return written.drop("bucket")

    def keep_newest(self, table: str, updates: DataFrame, key: list[str], order: list[str]) -> DataFrame:
        """Merge ``updates`` into ``table``, keeping the last row of each key by ``order``.

        Of equal rows the stored one stays. Returns the rows that the updates have won.
        """
        stored = self.read(table, f"{_ddl(updates)}, refresh long", self.buckets_of(updates, *key))
        rows = stored.unionByName(updates.withColumn("refresh", F.lit(self.refresh).cast("long")))
        # A smaller refresh wins a tie.
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), F.struct(*order, -F.col("refresh"))).alias("row"))
        return self.write(table, newest.select("row.*"), *key).where(F.col("refresh") == self.refresh).drop("refresh")

    def commit(self) -> None:
        """Make the changes visible to readers."""
        self.spark.createDataFrame([(self.refresh, self.folders)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
