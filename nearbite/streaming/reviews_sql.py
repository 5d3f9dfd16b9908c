"""DuckDB SQL queries that reproduce the final results of :mod:`.reviews`."""

from nearbite.plans.ingest_sql import REVIEW_CSV_INGEST
from nearbite.plans.shared_sql import (
    DISTINCT_REVIEWS,
    ERROR_METRICS,
    LOCAL_RESTAURANTS,
    RESTAURANTS,
    with_predictions,
)

STREAM_LOCAL_RATINGS = f"""
    SELECT review_id, business_id, user_id, stars, date
    FROM {DISTINCT_REVIEWS} SEMI JOIN {LOCAL_RESTAURANTS} USING (business_id)
    WHERE user_id IS NOT NULL AND stars IS NOT NULL"""

STREAM_RESTAURANT_SCORES = f"""
    SELECT business_id, count(*) AS n_ratings, count(*) FILTER (stars >= 4) AS n_liked, avg(stars) AS mean_stars,
        max(date) AS last_date
    FROM {DISTINCT_REVIEWS} SEMI JOIN {RESTAURANTS} USING (business_id)
    WHERE stars BETWEEN 1 AND 5
    GROUP BY business_id"""

STREAM_MODEL_DRIFT = f"""
    SELECT date_trunc('month', date)::DATE AS month_start, {ERROR_METRICS}
    FROM {with_predictions(DISTINCT_REVIEWS)} WHERE stars IS NOT NULL AND date IS NOT NULL
    GROUP BY month_start"""

STREAM_REVIEW_FILES = f"""
    SELECT file_id, count(review_id) AS n_sound, count(status) - count(review_id) AS n_rejected,
        coalesce(sum(stars), 0)::BIGINT AS stars_sum, max(date) AS last_date
    FROM review_files LEFT JOIN ({REVIEW_CSV_INGEST}) USING (file_id)
    GROUP BY file_id"""
