"""The top-k join as a Spark operator.

Each unit of work pairs one cell of candidates, which a task holds in memory, with one group of queries, which is
streamed. Both are bounded in size; a cell with many queries is replicated once per query group.
If all candidates fit in one cell, a single pass is enough. Otherwise they are partitioned and searched in two passes:

1. Each query searches one greedily chosen cell. The k-th best sort key found there becomes its threshold (``floor``).
2. It then searches only the remaining cells whose score upper bound reaches that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from nearbite.arrow import split_batches_by_key
from nearbite.operators.joins import skew_join
from nearbite.operators.numbering import add_global_row_index
from nearbite.operators.ranking import top_k_per_group
from nearbite.operators.search.block import search_batches
from nearbite.operators.search.cells import CellIndex
from nearbite.operators.search.rankings import Ranking
from nearbite.workspace import (
    is_parquet_scan,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

# A smaller query group does not justify the cost of replicating a cell.
_MIN_QUERY_GROUP_SIZE = 100
# Prune duplicate vectors when they exceed this fraction of the candidates plus this many rows.
_TOLERATED_SHARE, _TOLERATED_COPIES = 0.2, 1_000

_INTERNAL_COLUMNS = ("vector", "floor", "excluded", "_cell", "_party")


@dataclass(frozen=True)
class SearchLimits:
    """Per-task size limits. They affect how the join is executed, never its result."""

    candidates_per_task: int = 400_000
    seekers_per_task: int = 200_000
    matches_per_task: int = 500_000


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    ranking: Ranking,
    k: int,
    *,
    exclude: DataFrame | None = None,
    exclude_self: bool = False,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the exact top ``k`` candidates for each query under ``ranking``, breaking ties by smaller id.

    Both DataFrames need a unique id as their first column and an array column ``vector``. Other columns are allowed,
    but ``vector`` must be the only shared name. ``exclude`` holds pairs of query and candidate ids that must not be
    matched, and ``exclude_self`` skips the candidate whose id equals the query's.

    The result has the query columns, a 1-based ``rank``, the candidate columns and ``score``, without the vectors.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
    search = _TopKSearch(
        queries.columns[0],
        candidates.columns[0],
        ranking,
        k,
        exclude,
        exclude_self,
        limits,
    )
    return search.run(queries, candidates).drop("sort_key")


@dataclass(frozen=True)
class _TopKSearch:
    seeker: str
    candidate: str
    ranking: Ranking
    k: int
    exclude: DataFrame | None
    exclude_self: bool
    limits: SearchLimits

    def run(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        weights = f"slice(vector, {self.ranking.n_leading + 1}, array_size(vector))"
        has_zero_weights = F.expr(
            f"{self.ranking.tiered} AND array_min({weights}) = 0 AND array_max({weights}) = 0"
        )
        (queries, query_stats), (candidates, candidate_stats) = run_concurrently(
            queries.sparkSession,
            lambda: _materialize_with_stats(
                queries, n_indifferent=F.count_if(has_zero_weights)
            ),
            lambda: _materialize_with_stats(
                candidates, n_vectors=F.expr("approx_count_distinct(xxhash64(vector))")
            ),
        )
        # All candidates tie for a query with all-zero weights, so it would have to scan every cell.
        if (
            query_stats["n_indifferent"]
            * (candidate_stats["n"] // self.limits.candidates_per_task)
            > query_stats["n"]
        ):
            zero_weight_matches = self._in_id_order(
                queries.where(has_zero_weights), candidates
            )
            return self.run(queries.where(~has_zero_weights), candidates).unionByName(
                zero_weight_matches
            )
        if (
            candidate_stats["n_vectors"]
            < (1 - _TOLERATED_SHARE) * candidate_stats["n"] - _TOLERATED_COPIES
        ):
            candidates, candidate_stats = _materialize_with_stats(
                self._without_surplus_copies(candidates)
            )
        queries = queries.withColumn("floor", F.expr("double(NULL)"))
        if candidate_stats["n"] <= self.limits.candidates_per_task:
            return self._in_one_cell(queries, candidates, query_stats["n"])
        index = CellIndex.of(
            candidates,
            candidate_stats["n"],
            self.ranking,
            self.limits.candidates_per_task,
        )
        return self._in_two_passes(
            index.admit(queries), index, self._party_size(queries, query_stats["n"])
        )

    def _in_one_cell(
        self, queries: DataFrame, candidates: DataFrame, n_queries: int
    ) -> DataFrame:
        n_groups = max(1, math.ceil(n_queries / self._party_size(queries, n_queries)))
        salt = F.expr(f"pmod(hash({self.seeker}), {n_groups})")
        salted_queries = self._with_excluded(queries, candidates).withColumn(
            "_party", salt
        )
        replicas = candidates.withColumn(
            "_party", F.expr(f"explode(sequence(0, {n_groups - 1}))")
        )
        return self._meet(
            salted_queries,
            replicas,
            lambda df: df.repartitionById(n_groups, "_party"),
            "_party",
        )

    def _in_two_passes(
        self, queries: DataFrame, index: CellIndex, group_size: int
    ) -> DataFrame:
        first_routes = materialize(index.most_promising(queries))
        first_matches = materialize(
            self._visit(first_routes, index.candidates, group_size)
        )
        thresholds = first_matches.where(F.col("rank") == self.k).selectExpr(
            self.seeker, "sort_key AS floor"
        )
        with_first_cell = queries.drop("floor").join(
            first_routes.selectExpr(self.seeker, "_cell AS _visited"), self.seeker
        )
        second_routes = index.worth_a_visit(
            with_first_cell.join(thresholds, self.seeker, "left")
        )
        second_routes = materialize(
            second_routes.where("_cell != _visited").drop("_visited")
        )
        matches = first_matches.unionByName(
            self._visit(second_routes, index.candidates, group_size)
        )
        return top_k_per_group(
            matches, [self.seeker], [F.desc("sort_key"), self.candidate], self.k
        )

    def _visit(
        self, routed_queries: DataFrame, candidates: DataFrame, group_size: int
    ) -> DataFrame:
        group_counts = routed_queries.groupBy("_cell").agg(
            F.expr(f"ceil(count(*) / {group_size}) AS _parties")
        )
        group_counts, metrics = materialize_with_metrics(
            group_counts, n=F.expr("zeroifnull(sum(_parties))")
        )
        salted_queries = skew_join(
            self._with_excluded(routed_queries, candidates, "_cell"),
            group_counts,
            "_cell",
        )
        salted_queries = salted_queries.withColumn(
            "_party", F.expr(f"pmod(xxhash64({self.seeker}), _parties)")
        )
        replicas = skew_join(candidates, group_counts, "_cell")
        replicas = replicas.withColumn(
            "_party", F.expr("explode(sequence(0L, _parties - 1))")
        )
        n_partitions = 2 * metrics["n"] + 1
        keys = ("_cell", "_party")
        salted_queries = salted_queries.drop("_parties")
        replicas = replicas.drop("_parties")
        return self._meet(
            salted_queries,
            replicas,
            lambda df: df.repartition(n_partitions, *keys),
            *keys,
        )

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        repartition: Callable[[DataFrame], DataFrame],
        *keys: str,
    ) -> DataFrame:
        """Search each group of rows with equal ``keys``, which ``repartition`` must co-locate in one partition.

        Avoids a cogroup, which would load each group fully into memory.
        """
        query_fields, candidate_fields = (
            [field for field in df.schema if field.name not in _INTERNAL_COLUMNS]
            for df in (queries, candidates)
        )
        score_fields = [
            StructField("score", DoubleType()),
            StructField("sort_key", DoubleType()),
        ]
        schema = StructType(
            [
                *query_fields,
                StructField("rank", IntegerType()),
                *candidate_fields,
                *score_fields,
            ]
        ).toNullable()
        query_cols, candidate_cols = (
            df.drop(*keys).columns for df in (queries, candidates)
        )
        aliased_cols = [
            "_offer" if name == "vector" else name for name in candidate_cols
        ]
        ranking, k = self.ranking, self.k

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group in groupby(
                split_batches_by_key(batches, [*keys, "_seeks"]),
                lambda item: item[0][:-1],
            ):
                sides = groupby(group, lambda item: item[0][-1])
                lacks_candidates, first_side = next(sides)
                if not lacks_candidates:
                    candidate_batches = (
                        batch.select(aliased_cols).rename_columns(candidate_cols)
                        for _, batch in first_side
                    )
                    query_batches = (
                        batch.select(query_cols)
                        for _, side in sides
                        for _, batch in side
                    )
                    for matches in search_batches(
                        query_batches, candidate_batches, ranking, k
                    ):
                        yield from matches.to_batches()

        tagged_candidates = candidates.withColumnRenamed("vector", "_offer").withColumn(
            "_seeks", F.lit(False)
        )
        combined = _union_with_missing_columns(
            tagged_candidates, queries.withColumn("_seeks", F.lit(True))
        )
        return (
            repartition(combined)
            .sortWithinPartitions(*keys, "_seeks")
            .mapInArrow(search_partition, schema)
        )

    def _party_size(self, queries: DataFrame, n_queries: int) -> int:
        queries_per_core = math.ceil(
            n_queries / queries.sparkSession.sparkContext.defaultParallelism
        )
        size = min(queries_per_core, self.limits.matches_per_task // self.k)
        return min(self.limits.seekers_per_task, max(_MIN_QUERY_GROUP_SIZE, size))

    def _with_excluded(
        self, queries: DataFrame, candidates: DataFrame, *cell_cols: str
    ) -> DataFrame:
        """Add each query's ``excluded`` ids, restricted to the candidates of one cell to bound the array size."""
        id_type = candidates.schema[self.candidate].dataType.simpleString()
        self_exclusion = f"CAST(array({self.seeker if self.exclude_self else ''}) AS array<{id_type}>)"
        if self.exclude is None:
            return queries.withColumn("excluded", F.expr(self_exclusion))
        pairs = self.exclude.select(self.seeker, self.candidate)
        matched_pairs = skew_join(
            pairs, candidates.select(self.candidate, *cell_cols), self.candidate
        )
        exclusions = matched_pairs.groupBy(self.seeker, *cell_cols).agg(
            F.collect_set(self.candidate).alias("excluded")
        )
        joined = queries.join(exclusions, [self.seeker, *cell_cols], "left")
        return joined.withColumn(
            "excluded",
            F.expr(f"coalesce(concat(excluded, {self_exclusion}), {self_exclusion})"),
        )

    def _without_surplus_copies(self, candidates: DataFrame) -> DataFrame:
        """Prune candidates with duplicate vectors, keeping only as many as any query's top-k could need."""
        max_copies = self.k + self.exclude_self
        if self.exclude is not None:
            exclusion_counts = (
                self.exclude.dropna(subset=self.seeker).groupBy(self.seeker).count()
            )
            max_copies += exclusion_counts.agg(F.zeroifnull(F.max("count"))).first()[0]
        if max_copies > _TOLERATED_COPIES:
            return candidates
        return top_k_per_group(
            candidates, ["vector"], [self.candidate], max_copies
        ).drop("rank")

    def _in_id_order(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Match queries that score every candidate 0, using surrogate vectors that rank smaller ids higher."""
        geo_prefix = (
            f"slice(CAST(vector AS array<double>), 1, {self.ranking.n_leading})"
        )
        indexed, _ = add_global_row_index(candidates, [self.candidate], "_number")
        matches = self.run(
            queries.withColumn("vector", F.expr(f"array_append({geo_prefix}, 1D)")),
            indexed.withColumn(
                "vector", F.expr(f"array_append({geo_prefix}, -double(_number))")
            ).drop("_number"),
        )
        return matches.withColumn("score", F.lit(0.0))


def _union_with_missing_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by name. Missing array columns become empty, since long runs of null arrays transfer slowly to Python."""

    def add_missing_arrays(df: DataFrame, other: DataFrame) -> DataFrame:
        array_fields = (
            field
            for field in other.drop(*df.columns).schema
            if isinstance(field.dataType, ArrayType)
        )
        return df.withColumns(
            {field.name: F.array().cast(field.dataType) for field in array_fields}
        )

    return add_missing_arrays(left, right).unionByName(
        add_missing_arrays(right, left), allowMissingColumns=True
    )


def _materialize_with_stats(df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
    """Materialize ``df`` unless it is a Parquet scan, and compute its row count ``n`` and the given ``metrics``.

    Single-precision vectors are not upcast until they are scored, which halves their memory use per task.
    """
    element_type = "float" if dict(df.dtypes)["vector"] == "array<float>" else "double"
    typed_df = df.withColumn("vector", F.expr(f"CAST(vector AS array<{element_type}>)"))
    metrics = {"n": F.count("*"), **metrics}
    if not is_parquet_scan(df):
        return materialize_with_metrics(typed_df, **metrics)
    return (
        typed_df,
        typed_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )
