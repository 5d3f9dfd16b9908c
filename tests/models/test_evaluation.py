from __future__ import annotations

from nearbite.models.evaluation import ranking_metrics
from tests.models.test_blocks import get_shuffle_write_bytes
from tests.runs import settings


def test_ranking_metrics_shuffle_less_than_one_id_per_recommendation(spark):
    user_ranks = spark.range(50_000).selectExpr(
        "md5(string(id DIV 10)) AS user_id", "int(1 + id % 10) AS rank"
    )
    recommendations = user_ranks.selectExpr("*", "md5(string(rank)) AS business_id")
    relevant_items = spark.range(20).selectExpr(
        "md5(string(id)) AS user_id", "md5(string(id)) AS business_id"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
        },
    ):
        metrics = ranking_metrics(recommendations, relevant_items, 10).collect()
    assert sorted(row.n_hits for row in metrics) == [0] * 10 + [1] * 10
    assert get_shuffle_write_bytes(spark) - bytes_before < 16 * 50_000


def test_hit_ranks_are_positions_of_relevant_items(spark):
    recommendations = spark.createDataFrame(
        [(1, 1, 7), (1, 2, 8), (1, 3, 9), (2, 1, 7)], ["user_id", "rank", "business_id"]
    )
    relevant_items = spark.createDataFrame(
        [(1, 9), (1, 7), (1, 5), (2, 8), (3, 7)], ["user_id", "business_id"]
    )
    metrics = ranking_metrics(
        recommendations, relevant_items, 3, with_hits=True
    ).select("user_id", "n_liked", "hit_ranks")
    assert sorted(metrics.collect()) == [(1, 3, [1, 3]), (2, 1, []), (3, 1, [])]
