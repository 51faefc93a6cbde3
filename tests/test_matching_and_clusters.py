import random

import pytest

import brute_force as bf
from spark_enrich.operators import graph
from spark_enrich.plans import organizations as org_jobs


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return str(data_root / request.param)


def test_organization_clusters_equal_union_find(spark, root):
    got = {r.uuid: (r.cluster_id, r.cluster_size) for r in org_jobs.organization_clusters(spark, root).collect()}
    assert got == bf.organization_clusters(root)


def test_connected_components_on_long_chain_and_hub(spark):
    # A chain of 300 nodes linked pairwise, a hub key shared by 200 nodes, and loners.
    members = [(f"c{i:04d}", f"link{i}") for i in range(300)] + [(f"c{i + 1:04d}", f"link{i}") for i in range(299)]
    members += [(f"h{i:04d}", "hub") for i in range(200)]
    nodes = [(f"c{i:04d}",) for i in range(300)] + [(f"h{i:04d}",) for i in range(200)] + [("z1",), ("z2",)]
    comps = graph.connected_components(
        spark.createDataFrame(nodes, "node string"), spark.createDataFrame(members, "node string, key string")
    )
    got = {r.node: (r.component, r.size) for r in comps.collect()}
    assert all(got[f"c{i:04d}"] == ("c0000", 300) for i in range(300))
    assert all(got[f"h{i:04d}"] == ("h0000", 200) for i in range(200))
    assert got["z1"] == ("z1", 1) and got["z2"] == ("z2", 1)


def test_components_of_a_chain_whose_smallest_ids_lie_at_its_ends(spark):
    chain = [0, *range(199, 1, -1), 1]
    found = graph.components(spark.createDataFrame(list(zip(chain, chain[1:])), "u long, v long")).collect()
    assert {tuple(r) for r in found} == {(n, 0) for n in chain}


def test_approx_distinct_within_error(spark, root):
    got = {r.country_code: r.distinct_names for r in org_jobs.approx_distinct_org_names(spark, root).collect()}
    exact = {}
    for o in bf.organizations(root):
        exact.setdefault(o["country_code"], set())
        if o["name"] is not None:
            exact[o["country_code"]].add(o["name"].lower())
    assert set(got) == set(exact)
    for cc, names in exact.items():
        n = len(names)
        assert (got[cc] == 0) if n == 0 else abs(got[cc] - n) <= 0.05 * n


def test_hot_match_keys_meet_the_error_bounds(spark, root):
    got = {r.name_key: r.approx_lines for r in org_jobs.hot_match_keys(spark, root).collect()}
    keys = [o["name"].lower() for o in bf.organizations(root) if o["name"] is not None]
    n = len(keys)
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    assert "stealth startup" in got
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - counts[k]) <= 0.001 * n
