import datetime

import numpy as np
import pytest

from spark_enrich.operators.ranking import rank_by_shared_members
from spark_enrich.plans.outages import outages

from brute_force import as_text, dig, loads_object, rows


def settled_scores(held):
    """Scores by title, from the dense matrix of shared companies."""
    titles = sorted(held)
    shared = np.array([[len(held[a] & held[b]) if a != b else 0 for b in titles] for a in titles], float)
    sums = shared.sum(1, keepdims=True)
    passed = np.where(sums > 0, shared / np.maximum(sums, 1), 1 / len(titles))
    scores = np.linalg.solve(np.eye(len(titles)) - 0.85 * passed.T, np.full(len(titles), 0.15 / len(titles)))
    return dict(zip(titles, scores))


def test_ranking_of_chains_and_lone_groups(spark):
    held = {f"g{i}": {i, i + 1} for i in range(12)} | {"alone": {99}, "apart": {98, 97}}
    pairs = spark.createDataFrame([(g, m) for g, members in held.items() for m in members], "g string, m long")
    for kept in (pairs, pairs.where("g in ('alone', 'apart')")):
        names = {r[0] for r in kept.select("g").collect()}
        got = {r[0]: r[2] for r in rank_by_shared_members(kept, "g", "m").collect()}
        assert got == pytest.approx(settled_scores({g: m for g, m in held.items() if g in names}), abs=1e-9)
    assert rank_by_shared_members(pairs.limit(0), "g", "m").count() == 0


def test_outages_join_failures_exactly_six_hours_apart(spark):
    def at(hours, micros=0):
        return datetime.datetime(2024, 1, 1, 5) + datetime.timedelta(hours=hours, microseconds=micros)

    fetches = [("a", 500, at(0)), ("b", 503, at(6)), ("a", 200, at(6)), ("c", 200, at(3)), ("a", 404, at(7)),
               ("b", 500, at(12, 1)), ("b", 500, at(12, 1)), ("b", 200, at(12, 1)), ("a", 500, at(40)), ("a", 200, at(41))]
    found = outages(spark.createDataFrame(fetches, "url string, status int, fetched_at timestamp")).orderBy("started_at").collect()
    assert [tuple(r) for r in found] == [(at(0), at(6), 2, 2, 2, 0), (at(12, 1), at(12, 1), 2, 1, 1, 1), (at(40), at(40), 1, 1, 0, 0)]
    assert outages(spark.createDataFrame([], "url string, status int, fetched_at timestamp")).count() == 0
