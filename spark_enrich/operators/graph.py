"""Connected components of entities linked directly or through shared keys.

:func:`components` takes links between nodes and alternates two steps until nothing
changes (the large-star and small-star scheme of Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). In the first every node tells its larger neighbours about
the smallest node it knows; in the second every node tells its smaller ones. The links
end as one star per component, centred on its smallest node. The number of rounds grows
with the logarithm of the longest chain, whatever the order of the ids.

:func:`connected_components` takes memberships ``(node, key)``, where nodes that share a
key are linked. Each member is linked to the smallest member of its key only, so a key
shared by millions of nodes costs one link per member and no pairs.

A node with very many links makes a hot join key. Both sides of each such join are stored
tables or fresh scans of them, so adaptive execution can split the hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_enrich.operators.storage import store


def _smallest(links: DataFrame) -> DataFrame:
    """For each node ``u`` of ``links`` the smallest of itself and its neighbours ``v``."""
    return store(links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least")), "component-smallest")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    told = both.where("v > u").join(_smallest(both), "u")
    return told.select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` runs from larger to smaller nodes."""
    smallest = _smallest(links)
    told = links.join(smallest, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return told.unionByName(smallest.select("u", F.col("least").alias("v")))


def _checksum(links: DataFrame) -> tuple:
    """Number of links and an order-free sum of their hashes."""
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def components(links: DataFrame, *, from_col: str = "u", to_col: str = "v") -> DataFrame:
    """``node, component`` for every node with a link to another; ``component`` is the smallest node reachable.

    Links may point either way and repeat; links of a node to itself and to null are
    ignored.
    """
    u, v = F.col(from_col), F.col(to_col)
    links = links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    links = store(links, "component-links")
    seen = _checksum(links)
    while seen[0]:
        links = store(_large_star(links).distinct(), "component-links")
        links = store(_small_star(links).distinct(), "component-links")
        if (now := _checksum(links)) == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def connected_components(
    nodes: DataFrame, memberships: DataFrame, *, node_col: str = "node", key_col: str = "key"
) -> DataFrame:
    """``node, component, size`` where ``component`` is the smallest node of its component.

    ``nodes`` lists every node (one column ``node_col``, distinct, non-null);
    ``memberships`` has ``node_col, key_col``. Nodes without keys are their own component.
    """
    members = memberships.select(F.col(node_col).alias("n"), F.col(key_col).alias("k")).where(
        F.col("n").isNotNull() & F.col("k").isNotNull())
    members = store(members, "component-memberships")
    # Repeated memberships make repeated links, which are few by then and dropped there.
    smallest = members.groupBy("k").agg(F.min("n").alias("v"), F.max("n").alias("last")).where("v != last").select("k", "v")
    found = components(members.join(store(smallest, "component-keys"), "k").select(F.col("n").alias("u"), "v"))
    # Only linked nodes have a component to count; most nodes often have no link at all.
    sizes = store(found.groupBy("component").agg(F.count("*").alias("size")), "component-sizes")
    linked = found.join(sizes, "component").select(F.col("node").alias("n"), "component", "size")
    return nodes.select(F.col(node_col).alias("node")).join(linked, F.col("node") == F.col("n"), "left").select(
        F.col("node").alias(node_col), F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).cast("long").alias("size"))
