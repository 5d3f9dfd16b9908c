from __future__ import annotations

from nearbite.operators.encoding import build_dictionaries
from tests.runs import get_query_plan, settings


def test_encode_avoids_sort_when_dictionary_exceeds_broadcast_threshold(spark):
    df = spark.range(90).selectExpr(
        "string(id % 9) AS user_id", "string(nullif(id % 5, 4)) AS business_id", "id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        encoded_df = (
            build_dictionaries(df).encode(df).select("id", "user_idx", "business_idx")
        )
        assert "Sort" not in get_query_plan(encoded_df)
        assert sorted(encoded_df.collect()) == [
            (n, n % 9, None if n % 5 == 4 else n % 5) for n in range(90)
        ]
