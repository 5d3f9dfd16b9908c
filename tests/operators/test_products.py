"""Test sparse products and derived operators against dense matrices, with limits low enough to shard hot keys."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from nearbite.operators import sparse_product as product_module
from nearbite.operators.cooccurrence import recommend_also_liked, find_cosine_neighbours
from nearbite.operators.set_similarity import find_similar_users
from nearbite.operators.sparse_product import sparse_product, sum_sparse_rows
from tests.algebra import top_k_per_row
from tests.runs import settings


def make_random_matrix(n_prolific: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of rated cells and their values, skewed by prolific users and a business half of all users rate."""
    rng = np.random.default_rng(0)
    probabilities = np.full((150, 80), 0.05)
    probabilities[:n_prolific], probabilities[:, 7] = 0.7, 0.5
    mask = rng.random(probabilities.shape) < probabilities
    return mask, mask * rng.choice([-4, 0, 1, 3, 4, 5], probabilities.shape)


@pytest.fixture(scope="module")
def matrix() -> tuple[np.ndarray, np.ndarray]:
    return make_random_matrix(4)


def make_matrix_entries_df(spark, mask: np.ndarray, values: np.ndarray):
    users, businesses = np.nonzero(mask)
    ids = {
        "user_id": [f"{user:03}" for user in users],
        "business_id": [f"{business:03}" for business in businesses],
    }
    return spark.createDataFrame(pd.DataFrame({**ids, "value": values[mask]}))


def collect_int_tuples(df, *columns: str) -> list[tuple]:
    return sorted(tuple(map(int, row)) for row in df.select(*columns).collect())


@pytest.mark.parametrize("k", [3, None])
def test_sparse_product_matches_dense_with_sharding_and_small_batches(spark, matrix, k):
    mask, values = matrix
    left_df = make_matrix_entries_df(spark, *matrix).selectExpr(
        "bigint(business_id) AS a", "user_id AS via", "value"
    )
    products = values.T @ values
    n_common = mask.T.astype(int) @ mask
    expected = top_k_per_row(
        np.where(n_common >= 2, products, -np.inf), k or len(products)
    )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        product_df = sparse_product(
            left_df,
            left_df.toDF("b", "via", "value"),
            k=k,
            min_common=2,
            terms_per_shard=200,
        )
        actual = collect_int_tuples(product_df, "a", "b", "product", "n_common")

    assert actual == sorted(
        (a, b, products[a, b], n_common[a, b]) for a, _, b in expected
    )


def test_sum_sparse_rows_bounds_terms_per_chunk(monkeypatch):
    entries = [{"b": b, "value": 2.0, "n": 1} for b in range(50)]
    batch = pa.record_batch(
        {"a": np.repeat([0, 1], 400), "shard": [0] * 800, "value": [1.0] * 800}
    )
    batch = batch.append_column("entries", pa.array([entries] * 800))
    sizes, original_sum = [], product_module._summed
    monkeypatch.setattr(
        product_module,
        "_summed",
        lambda chunk: sizes.append(50 * len(chunk)) or original_sum(chunk),
    )
    actual = pa.concat_batches(list(sum_sparse_rows([batch], terms_at_once=1_000)))[
        "entries"
    ].to_pylist()
    assert (
        max(sizes) <= 1_050
        and actual == [[{"b": b, "value": 800, "n": 400} for b in range(50)]] * 2
    )


@pytest.mark.parametrize(
    ("n_prolific", "min_common"), [(1, 1), (4, 2), (4, 4), (100, 2)]
)
def test_cosine_neighbours_are_exact_with_prolific_users(spark, n_prolific, min_common):
    mask, values = matrix = make_random_matrix(n_prolific)
    unit_vectors = values / np.linalg.norm(values, axis=0)
    cosines = np.where(
        mask.T.astype(int) @ mask >= min_common, unit_vectors.T @ unit_vectors, -np.inf
    )
    np.fill_diagonal(cosines, -np.inf)

    actual = find_cosine_neighbours(
        make_matrix_entries_df(spark, *matrix), 5, min_common, prolific_cells=30
    ).toPandas()

    a = actual.business_id.astype(int)
    b = actual.neighbour_id.astype(int)
    assert sorted(zip(a, actual["rank"], b)) == top_k_per_row(cosines.round(9), 5)
    assert np.allclose(actual.similarity, cosines[a, b])
    assert (actual.n_common == (mask[:, a] & mask[:, b]).sum(axis=0)).all()


def test_also_liked_scores_are_exact_with_prolific_users(spark, matrix):
    mask, values = matrix
    likes = (values >= 4).astype(int)
    weights = likes.T @ likes * (1 - np.eye(80))
    top_weights = np.zeros((80, 80))
    for a, _, b in top_k_per_row(np.where(weights > 0, weights, -np.inf), 6):
        top_weights[a, b] = weights[a, b]
    scores = np.where((likes @ top_weights > 0) & ~mask, likes @ top_weights, -np.inf)
    reviews_df = make_matrix_entries_df(spark, *matrix).selectExpr(
        "user_id", "business_id", "value >= 4 AS is_liked"
    )

    actual = collect_int_tuples(
        recommend_also_liked(reviews_df, 4, 6, 10),
        "user_id",
        "rank",
        "business_id",
        "score",
    )

    assert actual == [
        (user, rank, business, scores[user, business])
        for user, rank, business in top_k_per_row(scores, 4)
    ]


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 5), (0.3, 1)])
def test_finds_all_similar_pairs_when_large_sets_are_sharded(
    spark, matrix, threshold, min_size
):
    near_duplicates = matrix[0] ^ (
        np.random.default_rng(1).random(matrix[0].shape) < 0.04
    )
    mask = np.vstack([matrix[0], near_duplicates])
    sizes = mask.sum(axis=1)
    n_common = mask.astype(int) @ mask.T
    is_similar = n_common >= threshold * (sizes + sizes[:, None] - n_common)
    pairs = np.argwhere(
        np.triu(is_similar & (np.minimum(sizes, sizes[:, None]) >= min_size), 1)
    )

    actual_df = find_similar_users(
        make_matrix_entries_df(spark, mask, mask).drop("value"),
        threshold,
        min_size,
        members_per_record=8,
    )

    assert collect_int_tuples(actual_df, "user_a", "user_b", "n_common") == [
        (a, b, n_common[a, b]) for a, b in pairs
    ]
