"""Ranking of groups that are linked by shared members.

Each group passes its score on in proportion to the members it shares with others, and keeps
receiving a small equal share. The scores solve a linear system, whose matrix is symmetric
once every group's score is divided by its number of shared links. The conjugate gradient
method therefore needs far fewer rounds than passing scores until they settle, and its
residual bounds the error, so it stops by accuracy and not after a number of rounds.

Pairs of groups are never formed: a round sums over the groups of each member, then over the
members of each group. Only a few totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_enrich.operators.storage import store


def rank_by_shared_members(memberships: DataFrame, group_col: str, member_col: str, *, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``group_col, n_members, score`` for every group; the scores add up to 1.

    ``memberships`` holds each pair of group and member once, without nulls. A group that
    shares no member passes its score on to all groups equally. The summed error of all
    scores is at most ``tolerance / (1 - damping)``.
    """
    pairs = store(memberships.select(F.col(group_col).alias("g"), F.col(member_col).alias("m")), "memberships")
    sizes = pairs.groupBy("m").agg((F.count("*") - 1).alias("others"))
    counted = store(pairs.join(sizes, "m"), "counted-memberships")
    groups = store(counted.groupBy("g").agg(F.count("*").alias("n"), F.count_if(F.col("others") > 0).alias("n_shared"), F.sum("others").alias("links")), "ranked-groups")
    shared = counted.where("others > 0").select("g", "m")

    # What a group receives by the equal shares alone is 1; unlinked groups receive nothing else.
    state = groups.where("links > 0").select("g", "n_shared", "links", F.lit(0.0).alias("x"), F.lit(1.0).alias("r"), (1 / F.col("links")).alias("p"))
    count, power = state.agg(F.count("*"), F.sum("p")).first()
    error = float(count)
    while error > tolerance * count:
        sent = shared.join(state.select("g", "p"), "g").groupBy("m").agg(F.sum("p").alias("p"))
        received = shared.join(sent, "m").groupBy("g").agg(F.sum("p").alias("received"))
        from_others = F.col("received") - F.col("n_shared") * F.col("p")
        state = store(state.join(received, "g").withColumn("q", F.col("links") * F.col("p") - damping * from_others).drop("received"), "ranking")
        step = power / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.withColumn("x", F.col("x") + step * F.col("p")).withColumn("r", F.col("r") - step * F.col("q"))
        left, error = state.agg(F.sum(F.col("r") * F.col("r") / F.col("links")), F.sum(F.abs("r"))).first()
        state = state.withColumn("p", F.col("r") / F.col("links") + left / power * F.col("p")).drop("q")
        power = left
    scores = groups.join(state.select("g", (F.col("x") * F.col("links")).alias("score")), "g", "left").fillna(1.0, ["score"])
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select(F.col("g").alias(group_col), F.col("n").alias("n_members"), (F.col("score") / F.lit(total)).alias("score"))
