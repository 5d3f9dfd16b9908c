"""Expressions that control how Catalyst optimizes a query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row by preventing Catalyst from inlining it into every filter that references it."""
    return F.explode(F.array(expr))
