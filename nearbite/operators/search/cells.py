"""Partition candidates into cells of similar vectors and route queries to the cells that may contain their matches.

Candidates are split recursively at the quartiles of the highest-variance axis, so cell sizes stay balanced even on
skewed data. Each level of splits is a DataFrame, and rows descend the tree by joining the levels in order.
The children of cell ``c`` are numbered from ``4 * c``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import matrix_to_list_array, list_array_to_matrix
from nearbite.operators.joins import skew_join
from nearbite.operators.search.rankings import (
    OFFSET,
    POINT,
    RADIUS,
    REACH,
    SLACK,
    Ranking,
)
from nearbite.workspace import map_concurrently, discard, materialize

_BRANCHING_FACTOR = 4
_SAMPLES_PER_CELL = 400
_BOUNDS_SAMPLE_SIZE = 10_000


@dataclass(frozen=True)
class CellIndex:
    """A distributed tree index that assigns each of the ``candidates`` to a ``_cell``.

    ``levels`` has one DataFrame per tree level, root first, with each cell's child bounding boxes in ``_parts``.
    """

    candidates: DataFrame
    levels: list[DataFrame]
    ranking: Ranking
    n_axes: int

    @classmethod
    def of(
        cls, candidates: DataFrame, n_candidates: int, ranking: Ranking, cell_size: int
    ) -> CellIndex:
        """Choose splits from a sample, like a range partitioner, then compute bounding boxes over all candidates."""
        sample_vectors = candidates.sample(
            min(1.0, _BOUNDS_SAMPLE_SIZE / n_candidates), seed=0
        ).select("vector")
        sample_vectors = list_array_to_matrix(sample_vectors.toArrow()["vector"])
        ranking = ranking.fitted_to(sample_vectors)
        axes = range(ranking.coordinates(sample_vectors).shape[1])
        depth = math.ceil(math.log(n_candidates / cell_size, _BRANCHING_FACTOR))

        assigned = root_candidates = _assign_root_cell(
            candidates, "_point", ranking.coordinates
        )
        sample = materialize(
            root_candidates.sample(
                min(1.0, _SAMPLES_PER_CELL * _BRANCHING_FACTOR**depth / n_candidates),
                seed=0,
            )
        )
        for _ in range(depth):
            splits = materialize(_choose_splits(sample, axes, ranking.tiered))
            sample = _cut(sample, splits)
            assigned = _cut(assigned, splits)
        assigned = materialize(assigned)
        discard(root_candidates)

        boxes = materialize(
            _merge_bounding_boxes(
                assigned.selectExpr("_cell AS cell", "_point AS low", "_point AS high"),
                axes,
            )
        )

        def build_level(height: int) -> DataFrame:
            children = _merge_bounding_boxes(
                boxes.withColumn(
                    "cell", F.expr(f"cell DIV {_BRANCHING_FACTOR**height}")
                ),
                axes,
            )
            siblings = children.groupBy(
                F.expr(f"cell DIV {_BRANCHING_FACTOR}").alias("_cell")
            )
            return materialize(
                siblings.agg(
                    F.expr("collect_list(struct(cell, low, high))").alias("_parts")
                )
            )

        levels = map_concurrently(
            candidates.sparkSession, build_level, reversed(range(depth))
        )
        return cls(assigned.drop("_point"), levels, ranking, len(axes))

    def admit(self, queries: DataFrame) -> DataFrame:
        """Add the ``_probe`` and root ``_cell`` columns that both routing methods require."""
        return _assign_root_cell(queries, "_probe", self.ranking.probes)

    def most_promising(self, queries: DataFrame) -> DataFrame:
        """Route each query to one ``_cell`` by greedily following the child with the highest score upper bound."""
        return self._descend(queries, F.slice(F.sort_array(self._open_parts()), 1, 1))

    def worth_a_visit(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every ``_cell`` whose score upper bound reaches the query's ``floor``, if set."""
        threshold = F.expr(f"coalesce(floor - _probe[{SLACK}], double('-inf'))")
        return self._descend(
            queries,
            F.filter(self._open_parts(), lambda child: -child.shortfall >= threshold),
        )

    def _descend(self, queries: DataFrame, selected_children: Column) -> DataFrame:
        for level in self.levels:
            queries = skew_join(queries, level, "_cell").withColumn(
                "_cell", F.explode_outer(selected_children.cell)
            )
            queries = queries.drop("_parts")
        return queries.where("_cell IS NOT NULL").drop("_probe")

    def _open_parts(self) -> Column:
        """Return the ``shortfall`` (negated upper bound) and ``cell`` of each child within the query's radius."""

        def with_min_distance(box: Column) -> Column:
            point = {
                axis: F.expr(f"_probe[{POINT + axis - 1}]")
                for axis in range(1, self.n_axes)
            }
            deltas = (
                F.greatest(box.low[axis] - x, x - box.high[axis], F.lit(0.0))
                for axis, x in point.items()
            )
            return F.struct(
                F.sqrt(sum(delta**2 for delta in deltas)).alias("gap"), box.alias("box")
            )

        def compute_bound(child: Column) -> Column:
            corners = (child.box.low, child.box.high)
            bound = F.greatest(
                *(
                    self.ranking.ceiling(offset, query_norm, corner[0], child.gap)
                    for corner in corners
                )
            )
            return F.struct((-bound).alias("shortfall"), child.box.cell.alias("cell"))

        radius, offset, query_norm = (
            F.expr(f"_probe[{index}]") for index in (RADIUS, OFFSET, REACH)
        )
        return F.transform(
            F.filter(
                F.transform("_parts", with_min_distance),
                lambda child: child.gap < radius,
            ),
            compute_bound,
        )


def _assign_root_cell(
    df: DataFrame, output_col: str, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def transform_vectors(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(transform(list_array_to_matrix(vectors)))

    return materialize(
        df.withColumns({output_col: transform_vectors("vector"), "_cell": F.expr("0L")})
    )


def _choose_splits(sample: DataFrame, axes: range, tiered: bool) -> DataFrame:
    """Choose each cell's ``_axis`` and ``_cuts``. If ``tiered``, the highest-norm cell is always split by norm."""
    variances = ", ".join(
        f"struct(var_pop(_point[{axis}]) AS width, {axis} AS axis)" for axis in axes[1:]
    )
    axis = F.expr(
        f"if({tiered} AND _cell = 0, 0, array_max(array({variances})).axis) AS _axis"
    )
    split_axes = sample.groupBy("_cell").agg(axis)
    quartiles = F.percentile_approx(
        _split_coordinate(sample),
        [i / _BRANCHING_FACTOR for i in range(1, _BRANCHING_FACTOR)],
    )
    return (
        skew_join(sample, split_axes, "_cell")
        .groupBy("_cell", "_axis")
        .agg(quartiles.alias("_cuts"))
    )


def _cut(df: DataFrame, splits: DataFrame) -> DataFrame:
    child_index = " + ".join(
        f"int(_value > _cuts[{i}])" for i in range(_BRANCHING_FACTOR - 1)
    )
    return (
        skew_join(df, splits, "_cell", "left")
        .withColumn("_value", _split_coordinate(df))
        .withColumn(
            "_cell", F.expr(f"_cell * {_BRANCHING_FACTOR} + zeroifnull({child_index})")
        )
        .drop("_axis", "_cuts", "_value")
    )


def _split_coordinate(candidates: DataFrame) -> Column:
    """Return the split coordinate, negated so the highest norms sort first and jittered so ties can be split."""
    jitter = f"(abs(_point[_axis]) + 1e-3D) * 1e-9D * xxhash64({candidates.columns[0]}) / pow(2, 63)"
    return F.expr(f"{jitter} - _point[_axis]")


def _merge_bounding_boxes(boxes: DataFrame, axes: range) -> DataFrame:
    low, high = (
        ", ".join(f"{agg_prefix}[{axis}])" for axis in axes)
        for agg_prefix in ("min(low", "max(high")
    )
    return boxes.groupBy("cell").agg(
        F.expr(f"array({low}) AS low"), F.expr(f"array({high}) AS high")
    )
