"""Exact top-k join that finds the best candidates for each query without a full cross join.

:mod:`.join` implements the operator, and :mod:`.cells` partitions the candidates and routes queries to them. Within a
task, :mod:`.block` scores one cell using the matrix products in :mod:`.rankings`.
"""

from nearbite.operators.search.join import SearchLimits, top_matches
from nearbite.operators.search.rankings import (
    Cosine,
    DotProduct,
    DotProductInRadius,
    NearestOnEllipsoid,
    NearestOnSphere,
)

__all__ = [
    "Cosine",
    "DotProduct",
    "DotProductInRadius",
    "NearestOnEllipsoid",
    "NearestOnSphere",
    "SearchLimits",
    "top_matches",
]
