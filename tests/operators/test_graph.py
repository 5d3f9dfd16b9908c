from __future__ import annotations

import pandas as pd
import pytest

from nearbite.operators import graph
from nearbite.operators.encoding import count_ids
from nearbite.operators.graph import connected_components, compute_k_core


def make_visits_df(spark, pairs):
    return spark.createDataFrame(
        pd.DataFrame(pairs, columns=["user_id", "business_id"])
    )


def test_long_chain_forms_single_component(spark):
    chain = [
        (f"{i:03}", f"{(i + offset) * 37 % 301:03}")
        for i in range(300)
        for offset in (0, 1)
    ]
    star = [(f"fan-{i}", "hub") for i in range(200)]

    members = connected_components(
        make_visits_df(spark, [*chain, *star, ("hub", "lonely")]), closing_links=20
    ).toPandas()

    summaries = (
        members.groupby(["component_id", "n_users", "n_businesses"]).size().to_dict()
    )
    assert summaries == {
        ("000", 300, 301): 601,
        ("hub", 200, 1): 201,
        ("lonely", 1, 1): 2,
    }


@pytest.mark.parametrize(("min_degree", "n_pairs"), [(2, 6), (3, 0)])
def test_k_core_prunes_entire_dangling_path(spark, min_degree, n_pairs):
    biclique = [(user, business) for user in "uvw" for business in ("b0", "c")]
    path = [(f"p{i}", f"b{i + offset}") for i in range(3) for offset in (0, 1)]
    core = compute_k_core(make_visits_df(spark, biclique + path), min_degree).collect()
    assert sorted(core) == [(*pair, 2, 3) for pair in biclique[:n_pairs]]


@pytest.mark.parametrize("links_per_task", [10_000, 1_000])
def test_k_core_prunes_long_chains_in_one_iteration(spark, monkeypatch, links_per_task):
    biclique = [(user, business) for user in "uv" for business in ("x0", "y0")]
    chains = [
        (f"{prefix}-{i}", f"{prefix}{i + offset}")
        for prefix in "xy"
        for i in range(300)
        for offset in (0, 1)
    ]
    edge_counts = []
    monkeypatch.setattr(
        graph, "count_ids", lambda df: edge_counts.append(df.count()) or count_ids(df)
    )
    core = compute_k_core(
        make_visits_df(spark, biclique + chains), 2, links_per_task
    ).collect()
    assert sorted(core) == [(*pair, 2, 2) for pair in biclique] and edge_counts == [
        1_204,
        4,
    ]
