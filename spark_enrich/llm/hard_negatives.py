"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are scaled to integers and scored by their inner product, so scores are exact and
ties are real. Of every vector its length and its angles to a few reference directions are
stored. If two vectors lie at angles a and b to one direction, the angle between them is
at least ``|a - b|`` and at most ``a + b``; with the lengths that bounds their score.
Rows are kept in the order of their label and angles, so neighbours in that order have
narrow bounds together. A run of rows is scored only against anchors whose score window
it can still reach, given the best rows found so far.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_enrich.llm.vectors import matrix, same_length, unit_rows, usable
from spark_enrich.operators.joins import bounded_broadcast
from spark_enrich.operators.storage import store

# Rows that share their bounds, and anchors compared with them at once.
RUN, ANCHORS = 512, 1024
# Longest scaled vector: scores of such vectors are exact in double precision.
LONGEST = 2.0**26


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles between ``vectors`` and unit ``directions``; a zero vector is at right angles to everything."""
    lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-300)
    return np.arccos(np.clip(vectors @ directions.T / lengths[:, None], -1, 1))


def score_bounds(angles: np.ndarray, length: np.ndarray, run_angles: np.ndarray, run_length: np.ndarray):
    """Least and largest score that anchors can have with any row of a run, widened by more than rounding errors."""
    nearest, farthest = run_angles.min(axis=0), run_angles.max(axis=0)
    least = np.maximum(np.maximum(angles - farthest, nearest - angles), 0).max(axis=1)
    most = np.minimum(np.minimum(angles + farthest, 2 * np.pi - angles - nearest), np.pi).min(axis=1)
    low, high = np.cos(most), np.cos(least)
    short, long = run_length.min(), run_length.max()
    slack = 1e-6 * length * long + 1
    return length * low * np.where(low >= 0, short, long) - slack, length * high * np.where(high >= 0, long, short) + slack


def _best(slot: np.ndarray, score: np.ndarray, found: np.ndarray, count: int):
    """The first ``count`` of every slot by falling score, then rising id."""
    order = np.lexsort((found, -score, slot))
    slot, score, found = slot[order], score[order], found[order]
    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
    return slot[rank < count], score[rank < count], found[rank < count], rank[rank < count]


def _search(same_label: bool, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores one part of the rows against one part of the anchors.

    Returns the best ``count`` rows for every target of an anchor, a target being a score
    window; only rows with the anchor's label are searched, or only those with another.
    """

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        results = []
        if len(rows) and len(anchors):
            rows = rows.sort_by([("label", "ascending"), ("nearest", "ascending"), ("angle", "ascending")])
            known = [rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]), matrix(rows["angles"]), rows["length"].to_numpy()]
            results = [_search_runs(known, anchors.slice(at, ANCHORS), same_label, count) for at in range(0, len(anchors), ANCHORS)]
        return pa.concat_tables(results) if results else _SCORES.empty_table()

    return search


_SCORES = pa.schema([("anchor_id", pa.int64()), ("target", pa.int64()), ("score", pa.int64()), ("found", pa.int64())])


def _search_runs(known: list[np.ndarray], anchors: pa.Table, same_label: bool, count: int) -> pa.Table:
    ids, labels, vectors, angles, lengths = known
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    own_vectors, own_angles, own_lengths = matrix(anchors["vector"]), matrix(anchors["angles"]), anchors["length"].to_numpy()
    targets = anchors["targets"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), pc.list_value_length(targets).to_numpy(zero_copy_only=False))
    target, least, most = (targets.flatten().field(name).to_numpy() for name in ("id", "least", "most"))
    least = least.astype(np.float64)
    slot, score, found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    for at in range(0, len(ids), RUN):
        run = slice(at, at + RUN)
        low, high = score_bounds(own_angles, own_lengths, angles[run], lengths[run])
        reached = (high[owner] >= least) & (low[owner] <= most)
        if same_label:
            reached &= (own_labels[owner] >= labels[at]) & (own_labels[owner] <= labels[run][-1])
        slots = np.flatnonzero(reached)
        if not len(slots):
            continue
        scored, place = np.unique(owner[slots], return_inverse=True)
        wanted = (own_labels[scored][:, None] == labels[run]) == same_label
        wanted &= own_ids[scored][:, None] != ids[run]
        scores = np.where(wanted, own_vectors[scored] @ vectors[run].T, -np.inf)[place]
        scores[(scores < least[slots][:, None]) | (scores > most[slots][:, None])] = -np.inf
        if scores.shape[1] > count:
            enough = np.partition(scores, -count, axis=1)[:, -count]
            i, j = np.nonzero((scores >= enough[:, None]) & (scores > -np.inf))
        else:
            i, j = np.nonzero(scores > -np.inf)
        slot, score, found, rank = _best(np.r_[slot, slots[i]], np.r_[score, scores[i, j]], np.r_[found, ids[run][j]], count)
        # From now on only rows at least as good as the last of a full list matter.
        full = rank == count - 1
        least[slot[full]] = np.maximum(least[slot[full]], score[full])
    return pa.table([own_ids[owner[slot]], target[slot], score.astype(np.int64), found], schema=_SCORES)


def _measured(rows: DataFrame, scale: float, references: int) -> DataFrame:
    """``rows`` with scaled vectors, their lengths and their angles to ``references`` of them."""
    some = rows.orderBy(F.xxhash64("id"), "id").where(F.exists("vector", lambda x: x != 0)).limit(references).select("vector").collect()
    directions = unit_rows(np.array([r[0] for r in some], np.float64)) if some else np.zeros((1, 1))
    whole = "id long, label long, is_anchor boolean, vector array<int>, length double, angles array<double>, nearest int, angle double"

    def measure(batches):
        for batch in batches:
            if not len(batch):
                continue
            with np.errstate(over="ignore"):
                vectors = np.floor(scale * matrix(batch["vector"]))
                lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            fits = lengths <= LONGEST
            vectors, lengths, batch = vectors[fits], lengths[fits], batch.filter(pa.array(fits))
            angles = _angles(vectors, directions) if vectors.shape[1] else np.zeros((len(vectors), 1))
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["is_anchor"], _lists(vectors.astype(np.int32)), pa.array(lengths), _lists(angles),
                 pa.array(nearest.astype(np.int32)), pa.array(np.take_along_axis(angles, nearest[:, None], 1)[:, 0])],
                names=["id", "label", "is_anchor", "vector", "length", "angles", "nearest", "angle"])

    return rows.mapInArrow(measure, whole)


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _ranked(scores: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "found")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    scale: float = 256.0, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
    references: int = 16, part_rows: int = 16384,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each component x becomes ``floor(scale * x)``. Positives of an anchor are its
    ``positives`` best other rows of the same label. Negatives of a positive are the best
    ``negatives`` rows of other labels that score ``least_percent`` to ``most_percent`` of
    it. Higher scores come first, ties by smaller id; where fewer rows qualify, all are
    returned. Every row is searched, by anchors and rows in parts of ``part_rows``.

    Rows without an id, a label or a vector take no part, nor do those with null or
    non-finite components, or a scaled length over 2^26, whose scores would not be exact.
    Of rows that repeat an id, the smallest by label and vector counts. Shorter vectors
    count as if filled up with zeros. Ids and labels are whole numbers.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                          F.col(f"`{vector_col}`").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = store(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*"), "labelled-vectors")
    rows, _ = same_length(rows, "vector")
    counts = rows.agg(F.count("*"), F.sum(F.col("is_anchor").cast("long"))).first()
    parts, anchor_parts = (max(1, -(-(n or 0) // part_rows)) for n in counts)
    rows = store(_measured(rows, scale, references).repartitionByRange(parts, "label", "nearest", "angle", "id").withColumn(
        "part", F.spark_partition_id()), "measured-vectors")
    anchors = rows.where("is_anchor").select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "length", "angles")],
                                             F.pmod(F.xxhash64("id"), F.lit(anchor_parts)).cast("int").alias("anchor_part"))
    copies = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(anchor_parts - 1))).alias("anchor_part"))

    def found(asked: DataFrame, same_label: bool, count: int) -> DataFrame:
        return _ranked(copies.groupBy("part", "anchor_part").cogroup(asked.groupBy("part", "anchor_part")).applyInArrow(
            _search(same_label, count), "anchor_id long, target long, score long, found long"), count)

    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(-(2**53)).alias("least"), F.lit(2**53).alias("most")))
    places, _ = bounded_broadcast(rows.select("label", "part").distinct(), name="label-parts")
    best = store(found(anchors.join(places, "label").withColumn("targets", everything), True, positives).select(
        F.col("anchor_id").alias("id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Only a score of 0 or more leaves room between the two percentages.
    windows = best.where("positive_score >= 0").groupBy("id").agg(F.collect_list(F.struct(
        F.col("positive_id").alias("id"), F.expr(f"({least_percent} * positive_score + 99) div 100").alias("least"),
        F.expr(f"({most_percent} * positive_score) div 100").alias("most"))).alias("targets"))
    asked = anchors.join(windows, "id").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    worst = found(asked, False, negatives)
    return worst.join(best, (worst["anchor_id"] == best["id"]) & (worst["target"] == best["positive_id"])).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
