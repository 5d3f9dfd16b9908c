"""DuckDB reference queries for :mod:`.rating_matrix`."""

from nearbite.plans.shared_sql import RATINGS, INTERACTIONS, id_dictionary_sql

SPARSE_RATING_MATRIX = f"""
    SELECT user_idx, business_idx, user_id, business_id, sum(stars)::BIGINT AS stars_sum,
        max(user_idx + 1) OVER () AS n_users, max(business_idx + 1) OVER () AS n_businesses
    FROM {RATINGS}
    JOIN {id_dictionary_sql(RATINGS, "user")} USING (user_id)
    JOIN {id_dictionary_sql(RATINGS, "business")} USING (business_id)
    GROUP BY user_idx, business_idx, user_id, business_id"""

MATRIX_AXES = f"""
    SELECT 'business' AS side, business_id AS entity_id FROM {RATINGS}
    UNION
    SELECT 'user', user_id FROM {RATINGS}
    ORDER BY side, entity_id"""

RATING_PIVOT = f"""
    SELECT user_id,
        {", ".join(f"sum(if(business_idx = {i}, stars, 0))::BIGINT AS top_{i + 1}" for i in range(10))}
    FROM {RATINGS} JOIN {id_dictionary_sql(RATINGS, "business", by_frequency=True)} USING (business_id)
    GROUP BY user_id"""

RATING_CORE = f"""
    WITH RECURSIVE peeled AS (
        SELECT *, 5::BIGINT AS user_degree, 5::BIGINT AS business_degree, false AS is_stable FROM {INTERACTIONS}
        UNION ALL
        SELECT *, min(least(user_degree, business_degree)) OVER () >= 5
        FROM (
            SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS user_degree,
                count(*) OVER (PARTITION BY business_id) AS business_degree
            FROM peeled p WHERE NOT is_stable AND p.user_degree >= 5 AND p.business_degree >= 5))
    SELECT * EXCLUDE (is_stable) FROM peeled WHERE is_stable"""

RATING_COMPONENTS = f"""
    WITH RECURSIVE visits AS {INTERACTIONS},
    labels (business_id, component_id) USING KEY (business_id) AS (
        SELECT DISTINCT business_id, business_id FROM visits
        UNION ALL
        SELECT v.business_id, min(carried.component_id)
        FROM (SELECT user_id, min(component_id) FROM labels JOIN visits USING (business_id) GROUP BY ALL)
            AS carried (user_id, component_id)
        JOIN visits v USING (user_id)
        JOIN recurring.labels held ON held.business_id = v.business_id
        WHERE carried.component_id < held.component_id
        GROUP BY v.business_id)
    SELECT *, count(*) FILTER (side = 'user') OVER (PARTITION BY component_id) AS n_users,
        count(*) FILTER (side = 'business') OVER (PARTITION BY component_id) AS n_businesses
    FROM (
        SELECT 'business' AS side, business_id AS entity_id, component_id FROM labels
        UNION
        SELECT 'user', user_id, component_id FROM labels JOIN visits USING (business_id))"""
