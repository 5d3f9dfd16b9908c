"""DuckDB SQL equivalents of the first run of each :mod:`.upserts` job."""

from nearbite.plans.ingest_sql import (
    BUSINESS_CSV_INGEST,
    REVIEW_CSV_INGEST,
    SUBMITTED_RATINGS,
)
from nearbite.plans.shared_sql import DISTINCT_REVIEWS

BUSINESS_CATALOG_UPSERT = f"""
    WITH released AS (
        SELECT DISTINCT ON (business_id) * EXCLUDE (line_id, status)
        FROM ({BUSINESS_CSV_INGEST}) WHERE status = 'ok' ORDER BY line_id DESC)
    SELECT *, 'unchanged' AS action FROM (FROM released INTERSECT FROM businesses)
    UNION ALL
    SELECT *, if(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted')
    FROM (FROM released EXCEPT FROM businesses)
    UNION ALL
    SELECT DISTINCT *, 'absent' FROM businesses ANTI JOIN released USING (business_id)"""

REVIEW_FILES_MERGE = f"""
    WITH winners AS (
        SELECT DISTINCT ON (review_id) *
        FROM ({REVIEW_CSV_INGEST}) JOIN (SELECT file_id, landed_at FROM review_files) USING (file_id)
        WHERE status = 'ok' ORDER BY landed_at DESC, file_id DESC, record_no DESC)
    SELECT review_id, user_id, business_id, stars, date,
        if(review_id IN (SELECT review_id FROM reviews), 'replaced', 'inserted') AS action, file_id
    FROM winners
    UNION ALL
    SELECT *, 'kept', NULL FROM {DISTINCT_REVIEWS} ANTI JOIN winners USING (review_id)"""

CURRENT_RATINGS_UPSERT = f"""
    SELECT user_id, business_id,
        first(stars ORDER BY source DESC, sent_at DESC, submission_id DESC, entry_no DESC, date DESC NULLS LAST,
            review_id DESC) AS stars,
        max(source) AS source, count(*) AS n_versions
    FROM (
        SELECT *, 'review' AS source FROM {DISTINCT_REVIEWS}
        UNION ALL BY NAME
        SELECT *, 'submission' AS source FROM {SUBMITTED_RATINGS})
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    GROUP BY user_id, business_id"""

ID_DICTIONARY_EXTEND = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, {side}_id AS entity_id, {side}_idx AS idx, false AS is_new FROM saved_{side}_keys
    UNION ALL
    SELECT '{side}', {side}_id,
        (SELECT coalesce(max({side}_idx), -1) FROM saved_{side}_keys) + row_number() OVER (ORDER BY {side}_id), true
    FROM (SELECT {side}_id FROM reviews WHERE {side}_id IS NOT NULL EXCEPT SELECT {side}_id FROM saved_{side}_keys)"""
    for side in ("user", "business")
)
