"""Consecutive row numbers without a global window, which would run in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.workspace import materialize_with_metrics

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id in the bits above.
_ROW_OFFSET_BITS = 33
# histogram_numeric merges values only when it runs out of bins, so one bin per possible partition gives exact counts.
_MAX_PARTITIONS = 2**31 - 1


def add_global_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Add the zero-based row index ``name``, ordered by ``order_by``. Also return the aggregates in ``metric_exprs``.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding partitions. The
    sorted rows are materialized first, because Spark samples the range bounds and could choose different ones on
    recomputation. Partition sizes are collected during materialization.
    """
    partition_expr = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    sorted_rows, metrics = materialize_with_metrics(
        rows.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id()),
        range_sizes=F.expr(f"histogram_numeric({partition_expr}, {_MAX_PARTITIONS})"),
        **metric_exprs,
    )
    sizes = {
        partition_id: int(size)
        for partition_id, size in metrics.pop("range_sizes") or []
    }
    preceding_ids = range(max(sizes, default=0))
    offsets = ", ".join(
        f"{offset}L"
        for offset in accumulate((sizes.get(i, 0) for i in preceding_ids), initial=0)
    )
    row_index = F.expr(
        f"array({offsets})[{partition_expr}] + (_place & {2**_ROW_OFFSET_BITS - 1})"
    )
    return sorted_rows.withColumn(name, row_index).drop("_place"), metrics
