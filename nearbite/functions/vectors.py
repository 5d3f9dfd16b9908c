"""Arithmetic on short vectors stored in array columns. Sums are unrolled to enable Spark codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: str, b: str, size: int) -> Column:
    """Return the double-precision dot product of two array columns of length ``size``."""
    return F.expr(" + ".join(f"double({a}[{i}]) * {b}[{i}]" for i in range(size)))


def norm(vector: str, size: int) -> Column:
    """Return the Euclidean (L2) norm of an array column of length ``size``."""
    return F.sqrt(dot(vector, vector, size))


def divide(vector: str, divisor: str, size: int) -> Column:
    """Divide each element of an array column of length ``size`` by the SQL expression ``divisor``."""
    return F.expr(
        f"array({', '.join(f'{vector}[{i}] / {divisor}' for i in range(size))})"
    )
