"""Test the top-k join against brute force, in a single cell and with limits that force partitioning and routing."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearbite.arrow import matrix_to_list_array
from nearbite.functions.geo import geodesic_km, great_circle_km, position
from nearbite.operators.nearest import (
    find_top_k_in_radius,
    find_nearest_in_radius,
    find_nearest_neighbours,
)
from nearbite.operators.search import Cosine, DotProduct, SearchLimits, top_matches
from nearbite.operators.search.block import search_batches, search_block
from nearbite.operators.search.cells import CellIndex
from tests.algebra import top_k_per_row
from tests.runs import get_query_plan
from tests.runs import settings as session_settings

SINGLE_CELL_LIMITS = SearchLimits()
MULTI_CELL_LIMITS = SearchLimits(candidates_per_task=300, seekers_per_task=150)
parametrize_search_limits = pytest.mark.parametrize(
    "limits", [SINGLE_CELL_LIMITS, MULTI_CELL_LIMITS], ids=["one cell", "many cells"]
)


def table(name: str, vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {
            name: np.arange(len(vectors)),
            "vector": matrix_to_list_array(vectors.astype(float)),
        }
    )


def collect_ranked_matches(matches_df, candidate_col: str = "candidate") -> list[tuple]:
    return sorted(
        map(tuple, matches_df.select("seeker", "rank", candidate_col).collect())
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 3_000),
    st.integers(1, 6),
    st.integers(1, 12),
    st.sampled_from([1, 3, 500]),
)
def test_search_block_is_exact_with_tied_scores(seed, n_candidates, n_dims, k, max_abs):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (40, n_candidates)
    )
    excluded = rng.integers(0, n_candidates, (40, 7))
    scores = (queries @ candidates.T).astype(float)
    np.put_along_axis(scores, excluded, -np.inf, axis=1)
    query_table = table("seeker", queries).append_column(
        "excluded", matrix_to_list_array(excluded)
    )
    query_table = query_table.append_column("floor", pa.nulls(40, pa.float64()))

    actual = search_block(
        query_table, table("candidate", candidates), DotProduct(), k
    ).to_pydict()

    assert list(
        zip(actual["seeker"], actual["rank"], actual["candidate"])
    ) == top_k_per_row(scores, k)


def test_search_block_peak_memory_is_bounded():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(50, 10))
    candidates = rng.normal(size=(100_000, 10))
    query_table = table("seeker", queries).append_column(
        "excluded", matrix_to_list_array(np.full((50, 1), -1))
    )
    query_table = query_table.append_column("floor", pa.nulls(50, pa.float64()))
    cell = table("candidate", candidates)
    tracemalloc.start()
    try:
        actual = search_block(query_table, cell, DotProduct(), 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        actual["candidate"].to_pylist()
        == (queries @ candidates.T).argmax(axis=1).tolist()
    )
    assert peak_bytes < 3 * candidates.nbytes


def test_float32_vectors_use_less_memory_and_match_float64_scores():
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.normal(size=(n, 10)).astype(np.float32) for n in (50, 100_000)
    )
    query_table = table("seeker", queries).append_column(
        "excluded", matrix_to_list_array(np.full((50, 1), -1))
    )
    query_table = query_table.append_column("floor", pa.nulls(50, pa.float64()))
    cell_f64 = table("candidate", candidates)
    cell_f32 = cell_f64.set_column(1, "vector", matrix_to_list_array(candidates)).take(
        rng.permutation(len(candidates))
    )
    tracemalloc.start()
    try:
        actual = search_block(query_table, cell_f32, DotProduct(), 3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.equals(search_block(query_table, cell_f64, DotProduct(), 3))
    assert peak_bytes < 4 * candidates.nbytes


@parametrize_search_limits
def test_top_matches_is_exact_with_float32_vectors(spark, limits):
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.normal(size=(n, 4)).astype(np.float32).astype(float) for n in (60, 1_100)
    )
    queries[:30] = 0
    queries_df, candidates_df = (
        spark.createDataFrame(table(name, vectors)).selectExpr(
            name, "CAST(vector AS array<float>) AS vector"
        )
        for name, vectors in (("seeker", queries), ("candidate", candidates))
    )
    assert collect_ranked_matches(
        top_matches(queries_df, candidates_df, DotProduct(), 5, limits=limits)
    ) == top_k_per_row(queries @ candidates.T, 5)


def test_search_block_is_exact_when_queries_are_chunked(monkeypatch):
    monkeypatch.setattr("nearbite.operators.search.block._ENTRIES_AT_ONCE", 21)
    monkeypatch.setattr("nearbite.operators.search.block._VECTORS_AT_ONCE", 16)
    rng = np.random.default_rng(0)
    queries = rng.integers(-9, 10, (40, 3))
    candidates = rng.integers(-9, 10, (900, 3))
    scores = (queries @ candidates.T).astype(float)
    excluded = scores.argmax(axis=1)[:, None]
    np.put_along_axis(scores, excluded, -np.inf, axis=1)
    query_table = table("seeker", queries).append_column(
        "excluded", matrix_to_list_array(excluded)
    )
    query_table = query_table.append_column("floor", pa.nulls(40, pa.float64()))
    actual = search_block(
        query_table,
        table("candidate", candidates).take(rng.permutation(900)),
        DotProduct(),
        3,
    )
    assert list(
        zip(*actual.select(["seeker", "rank", "candidate"]).to_pydict().values())
    ) == top_k_per_row(scores, 3)


@parametrize_search_limits
def test_dot_product_search_handles_duplicates_zero_vectors_and_exclusions(
    spark, limits
):
    rng = np.random.default_rng(1)
    queries, candidates = (
        np.round(rng.normal(1, [0.2, 1, 3, 1], (n, 4)) * 8) for n in (300, 6_000)
    )
    queries[::3] = 0
    candidates[::2] = candidates[np.abs(candidates).sum(axis=1).argmax()]
    scores = queries @ candidates.T
    excluded = [
        (query, int(candidate))
        for query, rank, candidate in top_k_per_row(scores, 30)
        if rank % 4
    ]
    scores[tuple(zip(*excluded))] = -np.inf

    matches = top_matches(
        spark.createDataFrame(table("seeker", queries)),
        spark.createDataFrame(table("candidate", candidates)),
        DotProduct(),
        10,
        exclude=spark.createDataFrame(excluded, "seeker long, candidate long"),
        limits=limits,
    ).toPandas()

    assert list(matches.columns) == ["seeker", "rank", "candidate", "score"]
    assert sorted(
        zip(matches.seeker, matches["rank"], matches.candidate)
    ) == top_k_per_row(scores, 10)
    assert (matches.score == scores[matches.seeker, matches.candidate]).all()


@parametrize_search_limits
def test_cosine_search_excludes_only_self_matches(spark, limits):
    vectors = np.random.default_rng(2).normal(size=(900, 5))
    vectors[100:140] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.round(vectors @ vectors.T, 9)
    np.fill_diagonal(scores, -np.inf)
    df = spark.createDataFrame(table("seeker", vectors))

    matches_df = top_matches(
        df,
        df.toDF("candidate", "vector"),
        Cosine(),
        4,
        exclude_self=True,
        limits=limits,
    )

    assert collect_ranked_matches(matches_df) == top_k_per_row(scores, 4)


@pytest.mark.parametrize(
    ("n_seekers", "n_candidates", "n_rows"), [(0, 3, 0), (3, 0, 0), (3, 2, 6)]
)
def test_top_matches_handles_empty_inputs_and_fewer_than_k_candidates(
    spark, n_seekers, n_candidates, n_rows
):
    queries_df = spark.range(n_seekers).selectExpr(
        "id AS seeker", "array(id, 1) AS vector"
    )
    candidates_df = spark.range(n_candidates).selectExpr(
        "id AS candidate", "array(1, id) AS vector"
    )
    assert top_matches(queries_df, candidates_df, DotProduct(), 5).count() == n_rows


def test_cell_sizes_and_probe_count_are_bounded_with_duplicate_candidates(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(200, 3))
    candidates = rng.normal(size=(30_000, 3))
    candidates[::3] = 0.5
    index = CellIndex.of(
        spark.createDataFrame(table("candidate", candidates)),
        len(candidates),
        DotProduct(),
        600,
    )
    score_thresholds = pa.array(np.sort(queries @ candidates.T, axis=1)[:, -5])
    queries_df = spark.createDataFrame(
        table("seeker", queries).append_column("floor", score_thresholds)
    )

    cell_sizes = index.candidates.groupBy("_cell").count().toPandas()["count"]
    probes_df = index.worth_a_visit(index.admit(queries_df))

    assert len(cell_sizes) == 64 and cell_sizes.max() <= 600
    assert probes_df.count() <= 2 * len(queries)


@pytest.fixture(scope="module")
def globe(spark):
    """Return circles and places clustered at a city, a single point, the antimeridian and a pole, plus outliers."""
    rng = np.random.default_rng(4)

    def make_points(id_col: str, n: int) -> pd.DataFrame:
        centres = np.array(
            [
                [45.4, -73.5, 0.05, 0.05],
                [45.4, -73.5, 0, 0],
                [-17, 180, 0.1, 0.1],
                [90, 0, 0.05, 200],
            ]
        )
        cluster_params = np.vstack([centres, [0, 0, 40, 100]])[rng.integers(0, 5, n)]
        latitude, longitude = rng.normal(cluster_params[:, :2], cluster_params[:, 2:]).T
        vectors = rng.integers(-3, 4, (n, 2)).tolist()
        latitude = np.where(
            np.abs(latitude) > 90, np.sign(latitude) * 180 - latitude, latitude
        )
        return pd.DataFrame(
            {
                id_col: range(n),
                "latitude": latitude,
                "longitude": longitude,
                "vector": vectors,
            }
        )

    circles = make_points("seeker", 150).assign(
        radius_km=rng.choice([0.5, 5, 20, 3_000, np.inf], 150)
    )
    return spark.createDataFrame(circles), spark.createDataFrame(
        make_points("candidate", 1_100)
    )


def compute_distance_matrix(queries_df, candidates_df, spherical: bool) -> np.ndarray:
    a = queries_df.select("seeker", position(spherical=spherical).alias("a"))
    b = candidates_df.select("candidate", position(spherical=spherical).alias("b"))
    pairs_df = a.crossJoin(b).select(
        "seeker", "candidate", (great_circle_km if spherical else geodesic_km)("a", "b")
    )
    sorted_pairs = (
        pairs_df.toDF("seeker", "candidate", "km")
        .toArrow()
        .to_pandas()
        .sort_values(["seeker", "candidate"])
    )
    return np.array(sorted_pairs.km).reshape(queries_df.count(), -1)


@pytest.fixture(scope="module")
def distances_in_radius(globe) -> np.ndarray:
    circles_df, places_df = globe
    distances = compute_distance_matrix(circles_df, places_df, spherical=False)
    return np.where(
        distances < circles_df.toPandas().radius_km.to_numpy()[:, None],
        distances,
        np.inf,
    )


@parametrize_search_limits
def test_nearest_in_radius(globe, distances_in_radius, limits):
    circles_df, places_df = (df.drop("vector") for df in globe)
    matches = find_nearest_in_radius(circles_df, places_df, 6, limits).toPandas()
    assert sorted(
        zip(matches.seeker, matches["rank"], matches.candidate)
    ) == top_k_per_row(-distances_in_radius, 6)
    assert np.allclose(
        matches.distance_km,
        distances_in_radius[matches.seeker, matches.candidate],
        rtol=1e-9,
    )


@parametrize_search_limits
def test_top_k_in_radius(globe, distances_in_radius, limits):
    queries, candidates = (np.stack(df.toPandas().vector) for df in globe)
    scores = np.where(np.isfinite(distances_in_radius), queries @ candidates.T, -np.inf)
    assert collect_ranked_matches(
        find_top_k_in_radius(*globe, 5, limits)
    ) == top_k_per_row(scores, 5)


@parametrize_search_limits
def test_nearest_neighbours_exclude_self(globe, limits):
    places_df = globe[1]
    queries_df = places_df.select(
        F.col("candidate").alias("seeker"), "latitude", "longitude"
    )
    distances = compute_distance_matrix(queries_df, places_df, spherical=True)
    np.fill_diagonal(distances, np.inf)
    assert collect_ranked_matches(
        find_nearest_neighbours(queries_df, 5, limits), "neighbour_id"
    ) == top_k_per_row(-distances, 5)


def make_query_table(queries: np.ndarray) -> pa.Table:
    query_table = table("seeker", queries).append_column(
        "excluded", matrix_to_list_array(np.full((len(queries), 1), -1))
    )
    return query_table.append_column("floor", pa.nulls(len(queries), pa.float64()))


def test_search_batches_yields_results_before_consuming_all_queries(monkeypatch):
    monkeypatch.setattr("nearbite.operators.search.block._ENTRIES_AT_ONCE", 30)
    vectors = np.random.default_rng(0).normal(size=(70, 3))
    query_batches = iter(make_query_table(vectors).to_batches(7))
    results = search_batches(
        query_batches, table("candidate", vectors).to_batches(9), DotProduct(), 3
    )
    assert len(next(results)) == 30 and sum(map(len, query_batches)) == 70 - 2 * 7


@parametrize_search_limits
def test_top_matches_streams_groups_across_batch_boundaries(spark, limits):
    rng = np.random.default_rng(0)
    queries = rng.integers(-9, 10, (320, 3))
    candidates = rng.integers(-9, 10, (400, 3))
    queries_df, candidates_df = map(
        spark.createDataFrame,
        (table("seeker", queries), table("candidate", candidates)),
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matches_df = top_matches(
            queries_df, candidates_df, DotProduct(), 3, limits=limits
        )
        assert "CoGroups" not in get_query_plan(matches_df)
        assert collect_ranked_matches(matches_df) == top_k_per_row(
            (queries @ candidates.T).astype(float), 3
        )


def test_search_batches_bounds_output_batch_size():
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(20_000, 3))
    candidates = rng.normal(size=(20, 3))
    query_batches = make_query_table(queries).to_batches(3_000)
    cell_batches = table("candidate", candidates).to_batches()
    results = list(search_batches(query_batches, cell_batches, DotProduct(), 5))
    assert max(map(len, results)) < 10_000
    assert np.array_equal(
        pa.concat_tables(results)["candidate"],
        np.argsort(-queries @ candidates.T)[:, :5].ravel(),
    )


def test_search_batches_retains_one_copy_of_cell_regardless_of_tree_depth():
    candidates = np.random.default_rng(0).normal(size=(100_000, 4))
    cell = table("candidate", candidates)
    query_batches = make_query_table(candidates[:5]).to_batches()
    cell_batches = (
        pa.ipc.read_record_batch(batch.serialize(), cell.schema)
        for batch in cell.to_batches(10_000)
    )
    baseline_bytes = (
        pa.total_allocated_bytes() + pa.system_memory_pool().bytes_allocated()
    )
    tracemalloc.start()
    try:
        results = search_batches(query_batches, cell_batches, DotProduct(), 1)
        actual, (retained_bytes, _) = next(results), tracemalloc.get_traced_memory()
        retained_bytes += (
            pa.total_allocated_bytes()
            + pa.system_memory_pool().bytes_allocated()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert (
        actual["candidate"].to_pylist()
        == (candidates[:5] @ candidates.T).argmax(axis=1).tolist()
    )
    assert retained_bytes < 2 * candidates.nbytes
