from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearbite.operators.numbering import add_global_row_index
from tests.runs import recorded_plans, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_range_partitions_are_counted_and_written_in_one_pass(spark):
    with settings(spark, MANY_PARTITIONS_CONF), recorded_plans() as plans:
        indexed_df, metrics = add_global_row_index(
            spark.range(5_000), [F.desc("id")], "number", n_rows=F.count("*")
        )
    assert len(plans) == 1 and len(indexed_df.inputFiles()) == 40
    assert metrics == {"n_rows": 5_000}
    assert sorted(indexed_df.collect()) == [(n, 4_999 - n) for n in range(5_000)]


@pytest.mark.parametrize(
    "keys",
    [[], [None], [None, None, "", "-", "9", *["Z"] * 500, "_", "a", "a"]],
    ids=["none", "null", "repeated"],
)
def test_row_index_is_contiguous_with_null_and_duplicate_keys(spark, keys):
    df = spark.createDataFrame([(key,) for key in reversed(keys)], "key string")
    with settings(spark, MANY_PARTITIONS_CONF):
        indexed_df, _ = add_global_row_index(df, ["key"], "number")
    assert sorted(indexed_df.select("number", "key").collect()) == list(enumerate(keys))
