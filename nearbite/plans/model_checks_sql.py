"""DuckDB SQL equivalents of the jobs in :mod:`.model_checks`."""

from nearbite.plans.shared_sql import (
    ERROR_METRICS,
    IS_TRAIN,
    BUSINESS_FACTORS,
    USER_FACTORS,
    with_predictions,
    top_k_per_user_sql,
)

_MAE_AGGREGATE = "avg(abs(stars - prediction)) AS mae"

PREDICT_RATINGS = f"""
    SELECT review_id, user_id, business_id, stars, prediction FROM {with_predictions("reviews")} WHERE prediction IS NOT NULL"""

SORTED_PREDICTIONS = f"""
    SELECT row_number() OVER (ORDER BY user_id, stars, review_id)::INT AS row_no, *
    FROM ({PREDICT_RATINGS}) WHERE stars IS NOT NULL QUALIFY row_no <= 5"""

SAVED_MODEL_RMSE = f"""
    SELECT rmse, n_scored, n_dropped FROM (SELECT {ERROR_METRICS} FROM {with_predictions("reviews")} WHERE stars IS NOT NULL)"""

HELD_OUT_RMSE = f"SELECT {ERROR_METRICS}, {_MAE_AGGREGATE} FROM {with_predictions('reviews')} WHERE stars IS NOT NULL AND NOT {IS_TRAIN}"

ERROR_BY_ACTIVITY = f"""
    SELECT user_band, business_band, {ERROR_METRICS}, {_MAE_AGGREGATE}
    FROM (
        SELECT *, (10 ^ floor(log10(count(*) OVER (PARTITION BY user_id) + 0.5)))::BIGINT AS user_band,
            (10 ^ floor(log10(count(*) OVER (PARTITION BY business_id) + 0.5)))::BIGINT AS business_band
        FROM {with_predictions("reviews")} WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
    GROUP BY user_band, business_band"""

RANKING_QUALITY = f"""
    SELECT user_id, n_liked, n_hits, n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
        gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n_liked, 10))]) AS ndcg_at_10
    FROM (
        SELECT user_id, count(*) AS n_liked, count(rank) AS n_hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
        FROM (SELECT DISTINCT user_id, business_id FROM ({PREDICT_RATINGS}) WHERE stars >= 4)
        LEFT JOIN {top_k_per_user_sql(10)} USING (user_id, business_id)
        GROUP BY user_id)"""

RECOMMENDATION_EXPOSURE = f"""
    SELECT business_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
        n_lists / (SELECT nullif(count(*), 0) FROM {USER_FACTORS}) AS user_share, avg(score) AS mean_score,
        coalesce(any_value(n_written), 0) AS n_reviews
    FROM {BUSINESS_FACTORS}
    LEFT JOIN {top_k_per_user_sql(5)} USING (business_id)
    LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n_written FROM reviews GROUP BY ALL) USING (business_id)
    GROUP BY business_id"""
