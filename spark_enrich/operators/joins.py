"""Joins of the enrichment, written for skewed keys and unbounded inputs.

* :func:`bounded_broadcast` broadcasts a side only after measuring it.
* :func:`salted_join` spreads hot keys over several tasks, so that one key holding a
  large share of the rows (``Stealth Startup`` names, say) does not become one task.
* The named joins (semi join, case-insensitive left join, keyed left join, unique-key
  lookup) are built from these two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.operators.sketches import heavy_hitters
from spark_enrich.operators.storage import fits_in, store

# Largest side, in bytes of JSON text, that is ever broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(
    df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES, *, name: str = "broadcast-side"
) -> tuple[DataFrame, bool]:
    """Store a side once, check its size, and mark it for broadcast only if it is small.

    The side is written to the shared work folder, so the join reads the stored rows and
    the lineage above is cut; the size check is one aggregate over the stored rows. Returns the stored side (with a broadcast hint when it fits in ``max_bytes``)
    and whether it was hinted; beyond the limit the caller's join is a shuffle join.
    """
    stored = store(df, name)
    if fits_in(stored, max_bytes):
        return F.broadcast(stored), True
    return stored, False


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    *,
    hot_fraction: float = 0.01,
    salts: int = 32,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``left_key = right_key`` that splits hot keys of the right side.

    Keys holding at least ``hot_fraction`` of the right rows are found with a bounded
    frequent-items sketch and counted exactly (:func:`heavy_hitters`); there are at most
    ``1 / hot_fraction`` of them, so marking them is a small broadcast. Right rows of a hot key are spread over ``salts`` slices by a hash of the
    whole row, which is deterministic, so recomputation after a lost executor puts every
    row in the same slice again. Left rows of a hot key are copied once per slice. Each
    (key, slice) pair is then an ordinary shuffle-join key, so a hot key's m x n output is
    produced by ``salts`` tasks instead of one.

    ``how`` is ``"inner"`` or ``"left"``. For a left join, a copy that meets an empty
    slice is dropped: a hot key always has right rows, so each left row still appears with
    every one of its matches exactly once, and unmatched keys are never hot.
    Null keys never match. Both key columns are kept in the output. ``hot_keys`` (one
    column of keys, at most ``1 / hot_fraction`` rows) can be given when the right side's
    hot keys are already known, as for a stored side joined many times; every given key
    must occur on the right side, which is what lets a left join drop empty slices.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if hot_keys is None:
        hot_keys = heavy_hitters(right, right_key, hot_fraction).select(right_key)
    hot = hot_keys.select(F.col(hot_keys.columns[0]).alias("__hot_key"), F.lit(True).alias("__hot"))
    # The same small side marks both inputs, so its broadcast is built once and reused.
    r = right.join(F.broadcast(hot), F.col(right_key) == F.col("__hot_key"), "left")
    row_hash = F.xxhash64(*[F.col(c) for c in right.columns])
    r = r.select(
        *[F.col(c) for c in right.columns],
        F.when(F.col("__hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int").alias("__rsalt"),
        F.lit(True).alias("__matched"),
    )
    l_marked = left.join(F.broadcast(hot), F.col(left_key) == F.col("__hot_key"), "left")
    copies = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    l_salted = l_marked.select(
        *[F.col(c) for c in left.columns], F.col("__hot").alias("__lhot"), F.explode(copies).alias("__lsalt")
    )
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("__lsalt") == F.col("__rsalt"))
    joined = l_salted.join(r, cond, how)
    if how == "left":
        joined = joined.where(~(F.coalesce(F.col("__lhot"), F.lit(False)) & F.col("__matched").isNull()))
    return joined.drop("__lhot", "__lsalt", "__rsalt", "__matched")


def semi_join_ignore_case(
    big: DataFrame,
    big_col: str,
    keys_from: DataFrame,
    key_col: str,
    *,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Rows of ``big`` whose lower-cased ``big_col`` equals some lower-cased ``key_col``.

    Each row of ``big`` is kept once however many keys match, and unchanged. Null values
    never match. The distinct keys are computed first and broadcast when their measured
    size allows, so the large side is filtered where it is read, without a shuffle; beyond
    the limit it is a shuffle semi join, whose skewed partitions adaptive execution splits.
    """
    keys = keys_from.select(F.lower(F.col(key_col)).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    keys, _ = bounded_broadcast(keys, max_broadcast_bytes, name="match-keys")
    return big.join(keys, F.lower(F.col(big_col)) == F.col("__key"), "left_semi")


def salted_join_on_left(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    *,
    hot_keys: DataFrame,
    salts: int = 32,
) -> DataFrame:
    """Equi-join that splits hot keys of the left side (the mirror of :func:`salted_join`).

    Left rows of a hot key go to one of ``salts`` slices by a hash of the whole row
    (deterministic across recomputation); right rows of a hot key are copied into every
    slice. Each left row appears once and meets all of its partners, so inner and left
    joins keep their meaning with no filtering afterwards. ``hot_keys`` is one column of
    at most a bounded number of keys (a heavy-hitter result), broadcast to mark both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = hot_keys.select(F.col(hot_keys.columns[0]).alias("__hot_key"), F.lit(True).alias("__hot"))
    l_marked = left.join(F.broadcast(hot), F.col(left_key) == F.col("__hot_key"), "left")
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    l_salted = l_marked.select(
        *[F.col(c) for c in left.columns],
        F.when(F.col("__hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int").alias("__lsalt"),
    )
    r_marked = right.join(F.broadcast(hot), F.col(right_key) == F.col("__hot_key"), "left")
    copies = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    r_salted = r_marked.select(*[F.col(c) for c in right.columns], F.explode(copies).alias("__rsalt"))
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("__lsalt") == F.col("__rsalt"))
    return l_salted.join(r_salted, cond, how).drop("__lsalt", "__rsalt")


def reduced_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_fraction: float = 0.01,
    salts: int = 32,
    name: str = "join-candidates",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left outer join of a smaller ``left`` to a large ``right`` on precomputed key columns.

    The right side is first reduced to the rows whose key occurs on the left (a semi join
    against the distinct left keys, broadcast when their measured size allows), and the
    reduced rows are stored, so the large side is read once. If the stored candidates are
    small they are broadcast into the join, where no key is ever gathered in one task;
    otherwise it is a shuffle join with hot keys salted (:func:`salted_join`). Null keys
    never match; both key columns are kept. ``keys_from`` (with a ``left_key`` column)
    can supply the left keys from a cheaper plan than ``left`` itself.
    """
    source = keys_from if keys_from is not None else left
    keys = source.select(F.col(left_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    keys, _ = bounded_broadcast(keys, max_broadcast_bytes, name="left-keys")
    candidates = store(right.join(keys, F.col(right_key) == F.col("__key"), "left_semi"), name)
    if fits_in(candidates, max_broadcast_bytes):
        return left.join(F.broadcast(candidates), F.col(left_key) == F.col(right_key), "left")
    return salted_join(left, candidates, left_key, right_key, "left", hot_fraction=hot_fraction, salts=salts)


def left_join_ignore_case(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    *,
    struct_name: str | None = None,
    right_fields: list[str] | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    hot_fraction: float = 0.01,
    salts: int = 32,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left outer join on equal lower-cased names; duplicates on both sides multiply.

    With ``struct_name``, the right side's ``right_fields`` are nested into one struct
    column after the join, so a left row without a match gets a struct whose fields are
    all null (written as ``{}``), not a null struct. The right side is reduced to the
    names present on the left before the join (:func:`reduced_left_join`); ``keys_from``
    (with a ``left_col`` column) can supply those names from a cheaper plan.
    """
    right_fields = right_fields or [c for c in right.columns]
    l = left.withColumn("__lkey", F.lower(F.col(left_col)))
    r = right.select(F.lower(F.col(right_col)).alias("__rkey"), *[F.col(c).alias(f"__r_{c}") for c in right_fields])
    key_source = keys_from.select(F.lower(F.col(left_col)).alias("__lkey")) if keys_from is not None else None
    joined = reduced_left_join(
        l, r, "__lkey", "__rkey", max_broadcast_bytes=max_broadcast_bytes, hot_fraction=hot_fraction, salts=salts,
        name="name-candidates", keys_from=key_source,
    )
    if struct_name:
        nested = F.struct(*[F.col(f"__r_{c}").alias(c) for c in right_fields]).alias(struct_name)
        return joined.select(*[F.col(c) for c in left.columns], nested)
    return joined.select(*[F.col(c) for c in left.columns], *[F.col(f"__r_{c}").alias(c) for c in right_fields])


def left_join_by_key(main: DataFrame, side: DataFrame, main_key: str, side_key: str) -> DataFrame:
    """Left outer join on exact, case-sensitive key equality, flattened into one row.

    Side columns other than the key are appended; a main row without a match gets nulls.
    A shuffle join: skewed main keys are split by adaptive execution.
    """
    side_cols = [c for c in side.columns if c != side_key]
    s = side.select(F.col(side_key).alias("__skey"), *[F.col(c) for c in side_cols])
    joined = main.join(s, F.col(main_key) == F.col("__skey"), "left")
    return joined.select(*[F.col(c) for c in main.columns], *[F.col(c) for c in side_cols])


def unique_key_table(side: DataFrame, key_col: str, value_cols: list[str]) -> DataFrame:
    """``side`` reduced to one row per key, failing the job if any key occurs twice.

    The check sits in a filter, so it cannot be pruned away: any action reading the
    result raises when a duplicate key exists.
    """
    grouped = side.groupBy(key_col).agg(
        F.count("*").alias("__n"), *[F.first(F.col(c)).alias(c) for c in value_cols]
    )
    dup_error = F.raise_error(F.concat(F.lit("duplicate key in lookup table: "), F.col(key_col).cast("string")))
    checked = grouped.where(F.when(F.col("__n") > 1, dup_error.cast("boolean")).otherwise(F.lit(True)))
    return checked.drop("__n")


def broadcast_lookup(
    main: DataFrame,
    main_key: Column,
    side: DataFrame,
    key_col: str,
    value_col: str,
    out_col: str,
    *,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Look ``main_key`` up in a table with unique keys; null on a miss.

    The side is checked for duplicate keys (the job fails if there are any), stored,
    measured, and broadcast when small; otherwise it is joined by shuffle.
    """
    table = unique_key_table(side.where(F.col(key_col).isNotNull()), key_col, [value_col])
    table, _ = bounded_broadcast(
        table.select(F.col(key_col).alias("__lkey"), F.col(value_col).alias("__lval")),
        max_broadcast_bytes,
        name="lookup-table",
    )
    joined = main.join(table, main_key == F.col("__lkey"), "left")
    return joined.select(*[F.col(c) for c in main.columns], F.col("__lval").alias(out_col))
