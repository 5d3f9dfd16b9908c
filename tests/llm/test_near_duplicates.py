from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from nearbite.arrow import lengths_to_offsets
from nearbite.llm.bag_minhash import shingle_bags, compute_signatures
from nearbite.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_clusters,
    weighted_jaccard,
)
from nearbite.llm.text_arrays import Ragged, mix64
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    Rows,
    replace_random_words,
    generate_cjk_text,
    prose,
    table,
    add_extra_columns,
    tokenize_words,
)
from tests.runs import settings


def count_shingles(text: str | None) -> Counter:
    words = tokenize_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(bool(words), len(words) - 4))
    )


def jaccard(a: Counter, b: Counter) -> float:
    overlap = (a & b if len(a) < len(b) else b & a).total()
    return overlap / max(1, a.total() + b.total() - overlap)


def cluster_by_brute_force(rows: Rows) -> dict[int, int]:
    bags = [
        (doc_id, text or "", count_shingles(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    cluster_ids = {doc_id: doc_id for doc_id, _, _ in bags}
    for (id_a, text_a, bag_a), (id_b, text_b, bag_b) in combinations(bags, 2):
        if cluster_ids[id_a] != cluster_ids[id_b] and (
            text_a == text_b or jaccard(bag_a, bag_b) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[id_a], cluster_ids[id_b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return cluster_ids


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([1], [3]),
        ([5, 1, 40, 7], [6, 2, 13, 0]),
        ([3_000, 1], [700, 900]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second])
    shingles = Ragged(
        mix64(np.nonzero(weights)[1].astype(np.uint64) + 1),
        lengths_to_offsets(np.count_nonzero(weights, axis=1)),
    )
    signature_a, signature_b = compute_signatures(
        shingles, weights[weights > 0], 20_000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.012
    )


def test_signatures_and_similarities_are_independent_of_batching():
    texts = [
        "One",
        prose(1, 300),
        "",
        "la " * 500,
        "la " * 400,
        replace_random_words(prose(1, 300), 4, 0),
        prose(1, 300) * 2,
    ]
    unbatched_signatures = [
        compute_signatures(*shingle_bags(pa.array([text]), 5), 50)[0] for text in texts
    ]
    assert (
        compute_signatures(*shingle_bags(pa.array(texts), 5), 50)
        == unbatched_signatures
    ).all()
    assert weighted_jaccard(pa.array(texts)).tolist() == [
        [jaccard(count_shingles(a), count_shingles(b)) for a in texts] for b in texts
    ]


def test_cjk_text_is_shingled_by_character():
    text = generate_cjk_text(1, 200)
    texts = [
        text,
        f"{text[:100]}x1の。한국{text[101:]}😀",
        generate_cjk_text(2, 200),
        "字",
    ]
    similarities = weighted_jaccard(pa.array(texts))
    assert similarities.tolist() == [
        [jaccard(count_shingles(a), count_shingles(b)) for a in texts] for b in texts
    ]
    assert similarities[0, 1] > 0.9 and similarities[0, 2] == 0


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(tile_bytes=20_000)],
    ids=["one tile", "many tiles"],
)
def test_clusters_match_brute_force(spark, similarity):
    edit_chain = [prose(1, 200)]
    for step in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    texts = [
        *edit_chain,
        *[prose(2, 50)] * 30,
        prose(2, 50).upper().replace(".", ";"),
        *(replace_random_words(prose(3, 100), 1 + n % 3, n) for n in range(90)),
        *(f"{prose(4, 80)} {prose(100 + n, 5 + n)}" for n in range(60)),
        *("la " * count for count in (100, 110, 400)),
        "Too short.",
        "too SHORT",
        "?!",
    ]
    rows = [
        *((n * 37 % 211, text) for n, text in enumerate(texts)),
        (9999, replace_random_words(EDGE_CASE_ROWS[4][1], 9, 0)),
        *EDGE_CASE_ROWS,
    ]
    actual = near_duplicate_clusters(
        add_extra_columns(table(spark, rows), "class_id", "bands"), similarity
    ).collect()
    assert sorted(actual) == sorted(cluster_by_brute_force(rows).items())


def test_many_exact_duplicates_cluster_with_their_near_duplicate(spark):
    text = prose(1, 99)
    rows = [(n, text if n % 3 else prose(n + 10, 12)) for n in range(6_000)] + [
        (-1, replace_random_words(text, 1, 0))
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = near_duplicate_clusters(table(spark, rows)).collect()
    assert sorted(actual) == [(n, -1 if n % 3 else n) for n in range(-1, 6_000)]


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (3, prose(1, 99)),
        (2, replace_random_words(prose(1, 99), 1, 0)),
        (4, None),
        (5, ""),
        (None, ""),
        *[(6, "Own.")] * 2,
    ]
    deduplicated_rows = drop_near_duplicates(
        add_extra_columns(table(spark, rows), "key", "class_id")
    ).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        2: 1,
        4: 1,
        None: 1,
        6: 2,
    }
    assert {row[2:] for row in deduplicated_rows} == {("mine", "mine")}


def test_handles_empty_input(spark):
    assert near_duplicate_clusters(table(spark, [])).isEmpty()
