"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of the hashes of its word
shingles, so texts that share most shingles differ in few bits. Documents are linked when
their fingerprints differ in at most ``radius`` bits, and linked documents form a group.

Fingerprints are compared exactly, tile by tile, with an exclusive-or of whole numpy
tiles and a bit count; inside a tile they are ordered by their number of set bits, and
tiles whose bit counts differ by more than the radius are skipped. Which fingerprints
share a tile follows from the radius: cut into ``radius + 1`` blocks or more, two linked
fingerprints agree on some of the blocks entirely, so only fingerprints with equal blocks
need to meet. As the number of fingerprints grows, more blocks must agree, which keeps
tiles at the same size. Only distinct fingerprints are compared, a tile that is still too
large is split into pairs of parts, and of a group's links only enough to connect it are
returned: exact copies and large groups cost one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.operators.graph import components
from spark_enrich.operators.joins import bounded_broadcast
from spark_enrich.operators.storage import store

BITS = 64
# Fingerprints compared with one numpy operation on each side.
TILE = 512


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, unsigned; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    votes = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, *, shingle_words: int = 4) -> Column:
    """SimHash of the lower-cased word shingles of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of_texts(text)


def _block_keys(fp: Column, radius: int, shared: int, key_bits: int) -> Column:
    """For every choice of ``shared`` out of ``radius + shared`` blocks, a key of those blocks' bits.

    At most ``key_bits`` bits of the blocks are used, spread evenly over them.
    """
    count = radius + shared
    edges = [BITS * i // count for i in range(count + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(count), shared)):
        key = F.lit(number).cast("long")
        for i, block in enumerate(chosen):
            bits = min(edges[block + 1] - edges[block], key_bits // shared + (i < key_bits % shared))
            key = F.shiftleft(key, bits).bitwiseOR(F.shiftrightunsigned(fp, edges[block]).bitwiseAND(F.lit((1 << bits) - 1)))
        keys.append(key)
    return F.array(*keys)


def link_within(left: np.ndarray, right: np.ndarray, radius: int, parent: np.ndarray, same: bool) -> None:
    """Join in ``parent`` what lies within ``radius`` bits; both sides hold positions sorted by set bits.

    ``left`` and ``right`` have the fingerprints in row 0, their positions in ``parent`` in
    row 1 and their numbers of set bits in row 2.
    """
    for a in range(0, left.shape[1], TILE):
        rows = left[:, a : a + TILE]
        first = np.searchsorted(right[2], max(int(rows[2, 0]) - radius, 0), "left")
        last = np.searchsorted(right[2], int(rows[2, -1]) + radius, "right")
        for b in range(max(first, a) if same else first, last, TILE):
            columns = right[:, b : min(b + TILE, last)]
            i, j = np.nonzero(np.bitwise_count(rows[0][:, None] ^ columns[0][None, :]) <= radius)
            _union(parent, rows[1][i].astype(np.int64), columns[1][j].astype(np.int64))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while (above := parent[roots]).tolist() != roots.tolist():
        roots = above
    return roots


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` for every i; a set's root is its smallest position."""
    while len(a):
        a, b = _roots(parent, a), _roots(parent, b)
        differ = a != b
        a, b = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
        np.minimum.at(parent, b, a)


def near_links(fingerprints: DataFrame, *, radius: int = 4, tile_rows: int = 4096) -> DataFrame:
    """Links ``u, v`` that connect all values of column ``fp`` (distinct) within ``radius`` bits of each other."""
    n = fingerprints.count()
    wanted = max(0, int(np.ceil(np.log2(max(n, 1) / tile_rows))))
    shared = 1
    while shared * (BITS // (radius + shared)) < wanted:
        shared += 1
    keyed = fingerprints.select("fp", F.explode(_block_keys(F.col("fp"), radius, shared, wanted)).alias("key"))
    large = store(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 4 * tile_rows), "large-tiles")
    parts = F.coalesce(F.ceil(F.col("n") / (2 * tile_rows)), F.lit(1)).cast("int")
    spread = keyed.join(large, "key", "left").select("fp", "key", parts.alias("parts")).withColumn(
        "part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    spread = spread.select("fp", "key", "part", met).select(
        "fp", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        values = tile["fp"].to_numpy().view(np.uint64)
        set_bits = np.bitwise_count(values)
        order = np.argsort(set_bits, kind="stable")
        rows = np.stack([values, np.arange(len(values), dtype=np.uint64), set_bits.astype(np.uint64)])[:, order]
        parent = np.arange(len(values))
        if tile["low"].iat[0] == tile["high"].iat[0]:
            link_within(rows, rows, radius, parent, same=True)
        else:
            in_low = (tile["part"] == tile["low"]).to_numpy()[order]
            link_within(rows[:, in_low], rows[:, ~in_low], radius, parent, same=False)
        roots = _roots(parent, np.arange(len(values)))
        linked = roots != np.arange(len(values))
        return pd.DataFrame({"u": values[linked].view(np.int64), "v": values[roots[linked]].view(np.int64)})

    return spread.groupBy("key", "low", "high").applyInPandas(compare, "u long, v long")


def near_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """``id, fp, component_id`` for every row: its fingerprint and the smallest id of its group.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows without an
    id belong to groups but never name them; a group of such rows only has a null name.
    """
    marked = store(docs.select(F.col(f"`{id_col}`").alias("id"),
                               fingerprint(F.col(f"`{text_col}`"), shingle_words=shingle_words).alias("fp")), "fingerprints")
    distinct = store(marked.groupBy("fp").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    found = store(components(near_links(distinct.select("fp"), radius=radius)), "near-duplicate-groups")
    grouped = distinct.join(found, distinct["fp"] == found["node"], "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))
    grouped = store(grouped, "fingerprint-groups")
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    names = store(grouped.join(store(names, "group-names"), "component").select("fp", "component_id"), "named-fingerprints")
    return marked.join(names, "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that name their group of near duplicates.

    Rows that repeat an id are one document and stay or go together. Rows without an id
    stay only in groups that no row with an id belongs to.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    names, _ = bounded_broadcast(
        groups.where(F.col("id").eqNullSafe(F.col("component_id"))).select("id").distinct(), name="kept-documents")
    return docs.join(names, docs[id_col].eqNullSafe(names["id"]), "left_semi")
