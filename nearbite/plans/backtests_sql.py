"""DuckDB reference queries for the :mod:`.backtests` jobs that do not need a trained model."""

from nearbite.plans.shared_sql import SPLIT_LOCAL_RATINGS

BASELINE_RMSE = f"""
    WITH ratings AS {SPLIT_LOCAL_RATINGS},
    held_out AS (
        SELECT *, (SELECT avg(stars) FROM ratings WHERE is_train) AS global_mean
        FROM ratings
        JOIN (SELECT user_id, avg(stars) AS user_mean FROM ratings WHERE is_train GROUP BY ALL) USING (user_id)
        JOIN (SELECT business_id, avg(stars) AS business_mean FROM ratings WHERE is_train GROUP BY ALL)
            USING (business_id)
        WHERE NOT is_train)
    """ + " UNION ALL ".join(
    f"""
    SELECT '{mean}' AS predictor, count(*) AS n_scored, sqrt(avg((stars - {mean}) ^ 2)) AS rmse,
        avg(abs(stars - {mean})) AS mae
    FROM held_out""" for mean in ("global_mean", "user_mean", "business_mean")
)
