"""DuckDB SQL equivalents of the :mod:`.training` jobs that do not need a trained model."""

from nearbite.plans.shared_sql import SPLIT_LOCAL_RATINGS

EVENLY_SPREAD_RATINGS = f"SELECT business_id, user_id, stars FROM {SPLIT_LOCAL_RATINGS}"
