"""Test joins, indexing and salting with broadcast joins disabled and one hot key holding a third of the rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from nearbite.operators.encoding import build_dictionaries
from nearbite.operators.hot_keys import salt_hot_keys
from nearbite.operators.joins import broadcast_limit, skew_join, union_by_name
from nearbite.operators.matrix import aggregate_rating_cells, build_sparse_rows
from tests.runs import get_query_plan, settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
}


@pytest.fixture
def facts(spark):
    return spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS id"
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, facts, key_type
):
    facts = facts.withColumn("key", F.col("key").cast(key_type))
    with settings(spark, LARGE_TABLE_CONF):
        sums_df = (
            skew_join(facts, facts.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.sum("count"), F.max("id"))
        )
        assert all(
            total == (20_040 if int(key) == 0 else 40) ** 2
            for key, total, _ in sums_df.collect()
        )
        assert "skew=true" in get_query_plan(sums_df)


def test_only_hot_keys_are_salted(facts):
    salted_df, is_salted = salt_hot_keys(facts, "key", "id", 2_000)
    sizes = salted_df.groupBy("key", "shard").count().toPandas()
    assert is_salted and sizes["count"].sum() == 60_000 and sizes["count"].max() < 2_500
    assert ((sizes.key == 0) == (sizes.shard > 0)).all()
    assert not salt_hot_keys(facts, "key", "id", 50_000)[1]


@pytest.mark.parametrize(
    ("by_frequency", "order"), [(False, "alphabetAsc"), (True, "frequencyDesc")]
)
def test_distributed_encoding_matches_string_indexer(spark, facts, by_frequency, order):
    df = facts.selectExpr(
        "nullif(string(key), '7') AS user_id", "char(45 + pmod(id, 70)) AS business_id"
    )
    with settings(spark, LARGE_TABLE_CONF):
        dictionaries = build_dictionaries(df, by_frequency=by_frequency)
    for side in ("user", "business"):
        labels = (
            StringIndexer(
                inputCol=f"{side}_id", outputCol="code", stringOrderType=order
            )
            .fit(df)
            .labels
        )
        assert sorted(dictionaries.of(side).collect()) == list(enumerate(labels))
    assert dictionaries.most_rows["user"] == 20_040
    assert dictionaries.encode(df).where("user_idx IS NULL").count() == 40


def test_build_sparse_rows_merges_sorted_chunks_into_one_row(facts):
    ratings_df = facts.selectExpr(
        "string(key) AS user_id", "string(id) AS business_id", "pmod(id, 5) AS stars"
    )
    dictionaries = build_dictionaries(ratings_df)
    cells_df = dictionaries.encode(aggregate_rating_cells(ratings_df))
    rows = sorted(
        build_sparse_rows(cells_df, dictionaries, cells_per_chunk=6_000).collect()
    )
    assert len(rows) == 1_000 and rows == sorted(
        build_sparse_rows(cells_df, dictionaries).collect()
    )
    with pytest.raises(ValueError, match="20040 cells"):
        build_sparse_rows(cells_df, dictionaries, max_cells=20_000)


@pytest.mark.parametrize(
    ("setting", "n_bytes"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("64MB", 64 * 2**20)],
)
def test_broadcast_limit_reads_session_config(spark, setting, n_bytes):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == n_bytes


def test_union_aligns_columns_by_name(spark):
    first_df = spark.createDataFrame(pd.DataFrame({"user_id": ["a"], "stars": [1]}))
    second_df = spark.createDataFrame(
        pd.DataFrame({"extra": [0], "stars": ["2"], "user_id": ["b"]})
    )
    assert union_by_name([first_df, second_df, first_df]).collect() == [
        ("a", 1),
        ("b", 2),
        ("a", 1),
    ]
    with pytest.raises(ValueError, match="stars"):
        union_by_name([first_df, second_df.drop("stars")])
