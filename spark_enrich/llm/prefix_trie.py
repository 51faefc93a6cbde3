"""A trie of conversations: which opening turns conversations share, and what storing them once saves.

Every turn gets the digest of the conversation up to it: a sum of hashes of each turn and
its position, so it can be added up in pieces. Conversations are first grouped by the
digests at the ends of fixed blocks of turns. Where all conversations that share a block's
start also share its end, all nodes inside the block have the same members, and the turns
of one conversation stand for all. Only where they diverge are the digests of single turns
compared, and there again of one conversation for each block.

Sums over a node's subtree need no walk over the trie. Each node is owned by its smallest
member, and the nodes that one conversation owns are the last stretch of its turns. So a
subtree's total is the sum, over its members, of what they own from that depth on.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_enrich.operators.storage import store

# Hashes of 40 bits, so that those of millions of turns add up within 63 bits.
HASHES = 3


def running_totals(rows: DataFrame, group: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums of ``totals`` over each ``group`` in ``order``, the row itself included.

    The rows are dealt out by ranges, so a group of any size spreads over several tasks;
    what lies in a group's earlier ranges is added to each of its rows.
    """
    dealt = rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id())
    dealt = store(dealt.select("*", *[total.cast("long").alias(f"own_{name}") for name, total in totals.items()]), "ranges")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "part").agg(*[F.sum(f"own_{name}").alias(name) for name in totals]).select(
        group, "part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"earlier_{name}") for name in totals])
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = dealt.select("*", *[F.sum(f"own_{name}").over(within).alias(f"here_{name}") for name in totals])
    return running.join(offsets, [group, "part"]).select(
        *[F.col(f"`{c}`") for c in rows.columns], *[(F.col(f"here_{n}") + F.col(f"earlier_{n}")).alias(n) for n in totals])


def _digested(turns: DataFrame, block_turns: int) -> DataFrame:
    """Turns with their position, the prefixes that end with and before them, and the bytes up to them."""
    placed = running_totals(turns, "id", ["turn", "content"], {"position": F.lit(1)})
    hashes = {f"h{k}": F.shiftrightunsigned(F.xxhash64(F.lit(k), "position", "content"), 24) for k in range(HASHES)}
    placed = placed.select("id", "position", "bytes", *[h.alias(f"own_{name}") for name, h in hashes.items()])
    summed = running_totals(placed.withColumnsRenamed({f"own_{name}": f"turn_{name}" for name in hashes}), "id", ["position"],
                            {name: F.col(f"turn_{name}") for name in hashes} | {"total": F.col("bytes")})
    return summed.select(
        "id", "position", "bytes", "total", F.expr(f"(position - 1) div {block_turns}").alias("block"),
        F.struct("position", *hashes).alias("prefix"),
        F.struct((F.col("position") - 1).alias("position"), *[(F.col(n) - F.col(f"turn_{n}")).alias(n) for n in hashes]).alias("parent"))


def _per_node(turns: DataFrame, blocks: DataFrame, in_block: dict[str, Column], at_turn: dict[str, Column]) -> DataFrame:
    """Sums over the members of every node.

    ``in_block`` has aggregates over the conversations that share a whole block;
    ``at_turn`` turns them into what those conversations add to the node of one turn.
    """
    shared = store(blocks.groupBy("start", "end").agg(
        F.min("id").alias("id"), F.min_by("block", "id").alias("block"), F.min("end_total").alias("end_total"),
        *[value.alias(name) for name, value in in_block.items()]), "shared-blocks")
    diverging = store(shared.groupBy("start").agg(F.count("*").alias("n")).where("n > 1").select("start"), "diverging-blocks")
    shared = shared.join(diverging.withColumn("diverges", F.lit(True)), "start", "left")
    rows = store(turns.join(shared, ["id", "block"]).select(
        "prefix", "parent", "id", "bytes", "total", "diverges", *[value.cast("long").alias(name) for name, value in at_turn.items()]), "block-turns")
    same = ["parent", "bytes", "total"]
    refined = rows.where("diverges").groupBy("prefix").agg(
        *[F.first(c).alias(c) for c in same], F.min("id").alias("id"), *[F.sum(name).alias(name) for name in at_turn])
    return rows.where("diverges is null").select(refined.columns).unionByName(refined)


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each block of a conversation: the prefixes around it and the bytes up to and after its end."""
    whole = turns.groupBy("id").agg(F.max("position").alias("length"), F.max("total").alias("all_bytes"))
    blocks = turns.groupBy("id", "block").agg(
        F.min_by("parent", "position").alias("start"), F.max_by("prefix", "position").alias("end"), F.max("total").alias("end_total"))
    return blocks.join(whole, "id").withColumn("after", F.col("all_bytes") - F.col("end_total"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", block_turns: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie and where each conversation ends.

    A node is a distinct sequence of first turns, by role and text; the root has none.
    ``nodes`` has ``prefix`` (the node's digest), ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens``: over its subtree, the UTF-8 bytes that are not stored again.
    ``ends`` has ``prefix, conv_id`` for every conversation.

    ``conversations`` may name, in ``id_col``, conversations without turns; they end at the
    root. Turns are ordered by ``turn_col``, null first; equal ones by a digest of role and
    text. Null roles and texts count as empty. Rows without an id are left out. Without any
    conversation there is no node.
    """
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    known = turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").alias("turn"), F.octet_length(text).cast("long").alias("bytes"),
                         F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("content")).where("id is not null")
    everyone = known.select("id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select(F.col(f"`{id_col}`").alias("id")).where("id is not null"))
    everyone = store(everyone.distinct(), "conversation-ids")
    known = store(_digested(known, block_turns), "digested-turns")
    blocks = store(_blocks(known), "conversation-blocks")

    ends_here = F.col("position") == F.col("end.position")
    nodes = store(_per_node(
        known, blocks,
        {"members": F.count("*"), "ending": F.count_if(F.col("end.position") == F.col("length")), "later_bytes": F.sum("after")},
        {"n_convs": F.col("members"), "n_ends": F.when(ends_here, F.col("ending")).otherwise(0),
         "member_bytes": F.col("later_bytes") + F.col("members") * (F.col("end_total") - F.col("total") + F.col("bytes"))}), "trie-nodes")

    owned = nodes.groupBy("id").agg(F.min("prefix.position").alias("owns_from"), F.min(F.col("total") - F.col("bytes")).alias("total_before"),
                                    F.count_if(F.col("n_convs") == F.col("n_ends")).alias("leaves"))
    owning = store(blocks.join(owned, "id", "left"), "owning-blocks")
    later = F.when(F.col("owns_from") <= F.col("end.position"), F.col("after")).otherwise(F.col("all_bytes") - F.col("total_before"))
    below = _per_node(
        known, owning,
        {"leaves": F.sum(F.coalesce("leaves", F.lit(0))), "later_bytes": F.sum(F.coalesce(later, F.lit(0))),
         "owns_from": F.min_by("owns_from", "id"), "total_before": F.min_by("total_before", "id")},
        {"n_leaves": F.col("leaves"), "stored_bytes": F.col("later_bytes") + F.when(
            F.col("owns_from") <= F.col("end.position"),
            F.col("end_total") - F.greatest(F.col("total") - F.col("bytes"), F.col("total_before"))).otherwise(0)})

    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children"))
    measured = nodes.join(below.select("prefix", "n_leaves", "stored_bytes"), "prefix").join(
        children.withColumnRenamed("parent", "prefix"), "prefix", "left")
    measured = store(measured.select("prefix", "parent", "id", F.col("prefix.position").alias("depth"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                                     "n_leaves", (F.col("member_bytes") - F.col("stored_bytes")).alias("saved_tokens")), "measured-nodes")
    at_root = F.struct(F.lit(0).cast("long").alias("position"), *[F.lit(0).cast("long").alias(f"h{k}") for k in range(HASHES)])
    nothing = F.lit(0).cast("long")
    below_root = everyone.select("id", F.lit(1).alias("n_convs"), *[nothing.alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]).unionByName(
        measured.where("depth = 1").select(F.lit(None).cast(everyone.schema["id"].dataType).alias("id"), nothing.alias("n_convs"),
                                           F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens"))
    root = below_root.agg(F.min("id").alias("id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).where("n_convs > 0").select(
        at_root.alias("prefix"), F.lit(None).cast(measured.schema["parent"].dataType).alias("parent"), "id", nothing.alias("depth"), "n_convs",
        "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    all_nodes = store(measured.unionByName(root), "all-nodes")
    parents = all_nodes.where("n_children > 0").select(F.col("prefix").alias("parent"), F.col("id").alias("parent_conv_id"))
    all_nodes = all_nodes.join(parents, "parent", "left").select(
        "prefix", F.col("id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    last = blocks.where(F.col("end.position") == F.col("length")).select("id", "end")
    ends = everyone.join(last, "id", "left").select(F.coalesce("end", at_root).alias("prefix"), F.col("id").alias("conv_id"))
    return all_nodes, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``prefix, ends_sha256``: the SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined range by range, and a node's ranges are then hashed in order, one at a
    time, so a node where very many conversations end is never held in memory.
    """
    dealt = store(ends.repartitionByRange("prefix", "conv_id").withColumn("part", F.spark_partition_id()), "ends")
    joined = dealt.groupBy("prefix", "part").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    joined = joined.withColumn("node", F.to_json("prefix"))

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for here, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if here == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(node, digest.hexdigest())])

    found = joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids").mapInArrow(hashed, "node string, ends_sha256 string")
    return found.select(F.from_json("node", ends.schema["prefix"].dataType).alias("prefix"), "ends_sha256")


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.string()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
