"""Near-duplicate embeddings by cross-polytope hashing.

Finding. A vector is turned by random rotations (sign flips and fast Hadamard transforms)
and hashed to the axis it then lies closest to, with its direction. Several such hashes
name a bucket, and several tables of buckets make up for neighbours that one table
separates. Each vector also enters the buckets of its runner-up axes, so fewer tables do.
Vectors of one bucket are compared exactly; only enough links to connect them leave a task.

Counting. All neighbours of a vector lie in its component, so links are counted there,
once a pair. Members close to the component's mean direction are certain to be linked with
each other and are counted without comparing them, which keeps large groups of copies
cheap. The others are compared with the whole component in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.llm.vectors import matrix, same_length, unit_rows, usable
from spark_enrich.operators.graph import components
from spark_enrich.operators.joins import bounded_broadcast
from spark_enrich.operators.storage import store

# Cosines computed with one numpy operation.
BLOCK = 1 << 22


class PolytopeHash:
    """Buckets of vectors in ``tables`` tables of ``hashes`` cross-polytope hashes each."""

    def __init__(self, length: int, tables: int, hashes: int, seed: int = 7):
        self.width = 1 << max(0, (length - 1).bit_length())
        self.tables, self.hashes = tables, hashes
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, hashes, 3, self.width))

    def _rotated(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        turned = np.zeros((len(vectors), self.width))
        turned[:, : vectors.shape[1]] = vectors
        for flip in signs:
            turned *= flip
            half = 1
            while half < self.width:
                pairs = turned.reshape(len(vectors), -1, 2, half)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), -1)
                half *= 2
        return turned

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its own bucket of every table, then those with one hash changed to its runner-up."""
        found = []
        for table in range(self.tables):
            best, second = [], []
            for signs in self.signs[table]:
                turned = self._rotated(vectors, signs)
                axes = np.argsort(np.abs(turned), axis=1)[:, ::-1][:, :2]
                codes = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
                best.append(codes[:, 0])
                second.append(codes[:, -1])
            for changed in range(-1, self.hashes):
                key = np.full(len(vectors), table, np.int64)
                for h in range(self.hashes):
                    key = key * (2 * self.width) + (second[h] if h == changed else best[h])
                found.append(key)
        return np.stack(found, axis=1)


def tables_needed(length: int, hashes: int, min_cosine: float, missed: float, trials: int = 4000) -> int:
    """Tables after which a pair at exactly ``min_cosine`` shares no bucket with probability ``missed``.

    The chance in one table is measured on random pairs at that angle.
    """
    if length < 2:
        return 1
    a, b = np.random.default_rng(1).normal(size=(2, trials, length))
    a = unit_rows(a)
    b = unit_rows(b - np.einsum("ij,ij->i", a, b)[:, None] * a)
    b = min_cosine * a + np.sqrt(1 - min_cosine**2) * b
    one = PolytopeHash(length, 1, hashes)
    met = (one.buckets(a)[:, :, None] == one.buckets(b)[:, None, :]).any(axis=(1, 2)).mean()
    return int(np.ceil(np.log(missed) / np.log(1 - min(max(met, 0.01), 0.9999))))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one reachable over the links ``i``, ``j``."""
    root = np.arange(n)
    while True:
        least, lower = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(lower, i, least)
        np.minimum.at(lower, j, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _connecting(rows: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.Table:
    """Links that connect what the links between positions ``i`` and ``j`` connect, at most one a row."""
    root = _roots(len(rows), i, j)
    linked = root != np.arange(len(rows))
    return pa.table({"u": rows[linked], "v": rows[root[linked]]})


def _links_in_buckets(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        buckets, rows, units = table["bucket"].to_numpy(), table["row"].to_numpy(), unit_rows(matrix(table["vector"]))
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        sizes = np.diff(np.r_[starts, len(buckets)])
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in np.unique(sizes[sizes > 1]):
            first = starts[sizes == size]
            step = max(1, BLOCK // int(size * size))
            for at in range(0, len(first), step):
                members = first[at : at + step, None] + np.arange(size)
                together = units[members]
                bucket, i, j = np.nonzero(np.triu(together @ together.transpose(0, 2, 1) >= min_cosine, 1))
                left.append(members[bucket, i])
                right.append(members[bucket, j])
        return _connecting(rows, np.concatenate(left), np.concatenate(right))

    return compare


def _in_tiles(rows: DataFrame, job: Callable, schema: str, tile_rows: int) -> DataFrame:
    """``job`` over the rows of each ``group`` against its rows marked ``visits``.

    Both sides of a group are cut into parts of about ``tile_rows``, and every two parts
    meet in one task, so no task holds a whole group. Groups without a marked row do not
    take part. ``job`` gets the row numbers, unit vectors and marks of one part of the
    group, then the row numbers and unit vectors of one part of the marked rows.
    """
    sizes = rows.groupBy("group").agg(
        F.ceil(F.count("*") / tile_rows).cast("int").alias("parts"), F.ceil(F.sum(F.col("visits").cast("int")) / tile_rows).cast("int").alias("visitor_parts"))
    sizes, _ = bounded_broadcast(sizes.where("visitor_parts > 0"), name="tiled-groups")
    known = rows.join(sizes, "group")

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("row"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    home = known.select("group", "row", "vector", "visits", F.lit(False).alias("visiting"), part("parts").alias("a"), every("visitor_parts").alias("b"))
    visitors = known.where("visits").select(
        "group", "row", "vector", "visits", F.lit(True).alias("visiting"), every("parts").alias("a"), part("visitor_parts").alias("b"))

    def meet(table: pa.Table) -> pa.Table:
        visiting = table["visiting"].to_numpy()
        numbers, units, marks = table["row"].to_numpy(), unit_rows(matrix(table["vector"])), table["visits"].to_numpy()
        return job(numbers[~visiting], units[~visiting], marks[~visiting], numbers[visiting], units[visiting])

    return home.unionByName(visitors).groupBy("group", "a", "b").applyInArrow(meet, schema)


def _near(units: np.ndarray, visitors: np.ndarray, min_cosine: float):
    """Positions of linked rows and visitors, block by block."""
    step = max(1, BLOCK // max(1, len(visitors)))
    for at in range(0, len(units), step):
        i, j = np.nonzero(units[at : at + step] @ visitors.T >= min_cosine)
        yield i + at, j


def _links_in_crowds(crowded: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Links of buckets too large for one task; ``crowded`` also has one vector of the bucket as ``lead``.

    Most of such a bucket are copies of one another, which linking them to the lead settles.
    """
    compared = store(crowded.withColumn("visits", ~F.coalesce(_cosine("vector", "lead") >= min_cosine, F.lit(False))), "crowded-buckets")
    near = compared.where("not visits and row != lead_row").select(F.col("row").alias("u"), F.col("lead_row").alias("v"))

    def connect(rows, units, marks, visitor_rows, visitors) -> pa.Table:
        i, j = (np.concatenate(x) for x in zip(*_near(units, visitors, min_cosine)))
        return _connecting(np.concatenate([rows, visitor_rows]), i, j + len(rows))

    tiles = compared.select(F.col("bucket").alias("group"), "row", "vector", "visits")
    return near.unionByName(_in_tiles(tiles, connect, "u long, v long", tile_rows))


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _links(vectors: DataFrame, length: int, min_cosine: float, missed: float, tile_rows: int) -> DataFrame:
    """Links ``u, v`` between row numbers that connect all vectors within ``min_cosine`` of each other."""
    n = vectors.count()
    width = 2 << max(0, (length - 1).bit_length())
    hashes = max(1, round(np.log(max(n / 16, 1)) / np.log(width)))
    polytope = PolytopeHash(length, tables_needed(length, hashes, min_cosine, missed), hashes)

    @F.pandas_udf("array<long>")
    def buckets(column: pd.Series) -> pd.Series:
        return pd.Series(list(polytope.buckets(unit_rows(np.stack(column.to_numpy()).astype(np.float64)))))

    hashed = store(vectors.withColumn("buckets", buckets("vector")), "hashed-vectors")
    placed = hashed.select("row", "vector", F.explode("buckets").alias("bucket"))
    sizes = hashed.select("row", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("row").alias("lead_row"))
    crowds = store(sizes.where(F.col("n") > tile_rows).select("bucket", "lead_row"), "crowded-bucket-leads")
    crowds = crowds.join(hashed.select(F.col("row").alias("lead_row"), F.col("vector").alias("lead")), "lead_row")
    crowds, _ = bounded_broadcast(crowds, name="crowded-bucket-leads")

    rows_in_all = n * polytope.tables * (1 + hashes)
    share = F.pmod(F.xxhash64("bucket"), F.lit(max(1, rows_in_all // tile_rows)))
    ordinary = placed.join(crowds.select("bucket"), "bucket", "left_anti").groupBy(share).applyInArrow(
        _links_in_buckets(min_cosine), "u long, v long")
    return ordinary.unionByName(_links_in_crowds(placed.join(crowds, "bucket"), min_cosine, tile_rows))


def _link_counts(members: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """``row, n_links`` from ``row, component, vector`` of all linked vectors."""
    means = members.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("mean"))
    means, _ = bounded_broadcast(means, name="component-means")
    # Two members are linked for certain if their angles to the mean add up to no more than a link's angle.
    certain = float(np.cos(np.arccos(min_cosine) / 2 - 1e-6))
    placed = store(members.join(means, "component").select(
        F.col("component").alias("group"), "row", "vector",
        (~F.coalesce(_cosine("vector", "mean") >= certain, F.lit(False))).alias("visits")), "component-members")
    central, _ = bounded_broadcast(placed.where("not visits").groupBy("group").agg((F.count("*") - 1).alias("n")), name="central-members")

    def count(rows, units, marks, visitor_rows, visitors) -> pa.Table:
        here, there = np.zeros(len(rows), np.int64), np.zeros(len(visitors), np.int64)
        for i, j in _near(units, visitors, min_cosine):
            other = rows[i] != visitor_rows[j]
            np.add.at(here, i[other], 1)
            np.add.at(there, j[other], 1)
        return pa.table({"row": np.concatenate([rows[~marks], visitor_rows]), "n": np.concatenate([here[~marks], there])})

    counted = _in_tiles(placed, count, "row long, n long", tile_rows).unionByName(
        placed.where("not visits").join(central, "group").select("row", "n"))
    return counted.groupBy("row").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
    min_cosine: float = 0.95, missed: float = 0.001, tile_rows: int = 4096,
) -> DataFrame:
    """``id, n_links, component_id`` for every row: its number of near duplicates and the smallest id of its group.

    Vectors are near duplicates at a cosine of ``min_cosine`` or more, in double precision.
    A pair at exactly that cosine goes unseen with probability ``missed`` at most, closer
    pairs far less often. Null and zero vectors and those with null or non-finite
    components are linked with nothing. Shorter vectors count as if filled up with zeros.
    Rows that repeat an id count each; rows without an id belong to groups but never name
    them. An empty table gives an empty table.
    """
    rows = store(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                                F.col(f"`{vector_col}`").alias("vector")), "numbered-vectors")
    known, length = same_length(rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select("row", "vector"), "vector")
    found = components(_links(known, length, min_cosine, missed, tile_rows))
    members = store(known.join(found, known["row"] == found["node"]).select("row", "component", "vector"), "linked-vectors")
    counts = _link_counts(members, min_cosine, tile_rows)
    linked = rows.select("row", "id").join(members.select("row", "component"), "row").join(counts, "row")
    linked = store(linked, "counted-vectors")
    names, _ = bounded_broadcast(linked.groupBy("component").agg(F.min("id").alias("component_id")), name="vector-group-names")
    linked = linked.join(names, "component").select("row", "n_links", "component_id", F.lit(True).alias("is_linked"))
    return rows.select("row", "id").join(linked, "row", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("is_linked"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
