"""DuckDB reference queries for :mod:`.catalog`."""

from nearbite.plans.shared_sql import (
    IS_RESTAURANT,
    LOCAL_RESTAURANTS,
    BUSINESSES_WITH_DISTANCE,
    IS_VALID_POINT,
    id_dictionary_sql,
    haversine,
)

_PLACE_COLUMNS = "business_id, name, latitude, longitude"

RESTAURANT_CATALOG = f"""
    SELECT business_idx, name, latitude, longitude, business_id
    FROM businesses JOIN {id_dictionary_sql("businesses", "business")} USING (business_id) WHERE {IS_RESTAURANT}"""

NEARBY_RESTAURANTS = f"""
    SELECT business_idx, name, latitude, longitude, business_id, distance_km
    FROM {LOCAL_RESTAURANTS} JOIN {id_dictionary_sql("businesses", "business")} USING (business_id) WHERE distance_km < 5"""

GEODESIC_DISTANCE = f"""
    SELECT business_id, distance_km FROM {BUSINESSES_WITH_DISTANCE}
    UNION ALL
    SELECT business_id, NULL FROM businesses WHERE {IS_VALID_POINT} IS NOT TRUE"""

HAVERSINE_DISTANCE = f"""
    SELECT business_id, if({IS_VALID_POINT}, {haversine("45.39322", "-73.493")}, NULL) AS distance_km FROM businesses"""

BUSINESSES_IN_CATEGORY = f"SELECT * FROM businesses WHERE {IS_RESTAURANT}"

BUSINESSES_IN_AREA = f"SELECT {_PLACE_COLUMNS}, distance_km FROM {BUSINESSES_WITH_DISTANCE} WHERE distance_km < 20"

RESTAURANT_PLACES = f"SELECT {_PLACE_COLUMNS} FROM businesses WHERE {IS_RESTAURANT}"

RESTAURANTS_WITH_NULL_DISTANCE = (
    f"SELECT *, NULL::DOUBLE AS distance_km FROM ({RESTAURANT_PLACES})"
)

RESTAURANTS_BY_DISTANCE = f"SELECT {_PLACE_COLUMNS}, distance_km FROM {LOCAL_RESTAURANTS} ORDER BY distance_km, business_id"
