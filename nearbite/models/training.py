"""Train factor models with alternating least squares (ALS).

The same algorithm is used for all data sizes. Initial vectors are derived from the id and the seed, and each
half-iteration solves exactly for all vectors of one side. The model does not depend on partitioning or key skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.functions.vectors import dot
from nearbite.models.blocks import RatingBlocks
from nearbite.models.factor_model import FactorModel
from nearbite.models.least_squares import gram_matrix, inverse_systems, solve_vectors
from nearbite.models.settings import AlsSettings
from nearbite.operators.encoding import (
    OTHER_SIDE,
    SIDES,
    IdDictionaries,
    build_dictionaries,
)
from nearbite.operators.joins import skew_join
from nearbite.operators.matrix import aggregate_rating_cells
from nearbite.workspace import map_concurrently, discard, materialize

# An id with more ratings than this is a hot key, whose ratings are never shuffled to a single task.
HOT_RATINGS_THRESHOLD = 2_000_000
# ALS uses a much lower hot key threshold: at this size, aggregated equations are smaller than the per-rating vectors.
SUMMED_RATINGS = 2_000
# Number of half-iterations to run in one job before materializing the factors, to keep plans and lineage short.
_HALF_ITERATIONS_PER_JOB = 8

# Maps each side to a DataFrame of its indices and ``features``.
Factors = Mapping[str, DataFrame]


@dataclass(frozen=True)
class EncodedRatings:
    """Ratings with ids encoded as integer indices, reusable across fits.

    ``rows`` is a materialized table with ``stars`` and, for each side, the index and a ``<side>_is_hot`` flag. It may
    contain ``n_copies`` replicas of the ratings, each with indices offset past those of the previous replica.
    """

    rows: DataFrame
    dictionaries: IdDictionaries
    hot_sides: frozenset[str]
    n_copies: int = 1
    _layouts: dict[int | None, RatingBlocks] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        hot_key_threshold: int = SUMMED_RATINGS,
        *,
        by_site: bool = False,
    ) -> EncodedRatings:
        """Encode ``ratings``, scanning them twice. ``user_id``, ``business_id`` and ``stars`` must be non-null."""
        dictionaries = build_dictionaries(ratings, by_site=by_site)
        rows = ratings.select("user_id", "business_id", "stars").where(
            "isnotnull(user_id) AND isnotnull(business_id)"
        )
        for side in SIDES:
            index_lookup = dictionaries.for_lookups(
                side, f"n_rows > {hot_key_threshold} AS {side}_is_hot"
            )
            # Every id has an index, but an inner join could broadcast the ratings, because Spark's size estimate
            # ignores any replication.
            rows = skew_join(rows, index_lookup, f"{side}_id", "left").drop(
                f"{side}_id"
            )
        hot_sides = frozenset(
            side for side in SIDES if dictionaries.most_rows[side] > hot_key_threshold
        )
        return cls(materialize(rows), dictionaries, hot_sides)

    @property
    def count(self) -> int:
        return self.dictionaries.total_rows["user"]

    def starting_users(self, settings: AlsSettings) -> DataFrame:
        """Initialise a pseudorandom vector for each user by hashing their id with the seed."""
        hash_exprs = (
            f"xxhash64(entity_id, {dim}, {settings.seed})"
            for dim in range(1, settings.rank + 1)
        )
        components_sql = ", ".join(
            f"abs({hash_expr} / pow(2, 63)) / sqrt({settings.rank})"
            for hash_expr in hash_exprs
        )
        return self.dictionaries.of("user", f"array({components_sql}) AS features")

    def iterate(
        self, user_factors: DataFrame, settings: AlsSettings, n_iterations: int
    ) -> Factors:
        """Run ALS from ``user_factors``, solving for businesses and then users. Both are stored in single precision."""
        factors = {"user": user_factors}
        n_half_iterations = 2 * n_iterations
        # End jobs on the smaller business side. In implicit ALS, each half-iteration needs the Gram matrix of the
        # previous one, so each runs as a separate job.
        job_boundaries = reversed(
            range(
                n_half_iterations - 1,
                0,
                -1 if settings.implicit else -_HALF_ITERATIONS_PER_JOB,
            )
        )
        for start, stop in pairwise(
            [0, *job_boundaries, n_half_iterations] if n_half_iterations else []
        ):
            input_side = SIDES[start % 2]
            output_side = SIDES[stop % 2]
            vectors = self._alternate(
                OTHER_SIDE[input_side], factors[input_side], settings, stop - start
            )
            stale_factors = factors.get(output_side)
            factors[output_side] = materialize(
                vectors.selectExpr(
                    f"{output_side}_idx", "CAST(features AS array<float>)"
                )
            )
            if stale_factors is not user_factors:
                discard(stale_factors)
        return factors

    def solve(
        self, side: str, fixed_factors: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Solve for the factors of ``side`` given the other side's ``fixed_factors``; see :func:`solve_vectors`."""
        return self._alternate(side, fixed_factors, settings, 1)

    def discard(self) -> None:
        """Delete the materialized ratings. Call this only after the last fit that uses them."""
        discard(
            self.rows,
            *(
                table
                for blocks in self._layouts.values()
                for table in blocks.parcels.values()
            ),
        )

    def _alternate(
        self,
        side: str,
        fixed_factors: DataFrame,
        settings: AlsSettings,
        n_half_iterations: int,
    ) -> DataFrame:
        if settings.partitions not in self._layouts:
            self._layouts[settings.partitions] = self._lay_out(settings.partitions)
        global_gram = (
            gram_matrix(fixed_factors, settings.rank) if settings.implicit else 0.0
        )
        return self._layouts[settings.partitions].alternate(
            side, fixed_factors, settings, n_half_iterations, global_gram
        )

    def _lay_out(self, n_blocks: int | None) -> RatingBlocks:
        rows = self.rows.selectExpr("*", "1L AS copies")
        if self.hot_sides == set(SIDES):
            # Ratings between two hot keys land in the same block, so collapse duplicates into one row with a count.
            both_keys_hot = F.expr("user_is_hot AND business_is_hot")
            rows = rows.where(~both_keys_hot).union(
                self.rows.where(both_keys_hot).groupBy(self.rows.columns).count()
            )
        sizes = {
            side: self.n_copies * size for side, size in self.dictionaries.sizes.items()
        }
        return RatingBlocks.of(rows, sizes, self.n_copies * self.count, n_blocks)

    def as_model(self, factors: Factors, settings: AlsSettings) -> FactorModel:
        """Build a :class:`FactorModel` by joining ``factors`` to their ids and ``n_ratings``."""

        def attach_ids(side: str) -> DataFrame:
            vectors = factors[side].select(f"{side}_idx", "features")
            return materialize(
                self.dictionaries.for_lookups(side, "n_rows AS n_ratings").join(
                    vectors, f"{side}_idx"
                )
            )

        return FactorModel(
            *map_concurrently(self.rows.sparkSession, attach_ids, SIDES),
            settings.rank,
            settings,
        )


def fit(
    ratings: DataFrame,
    settings: AlsSettings,
    hot_key_threshold: int = SUMMED_RATINGS,
    *,
    by_site: bool = False,
) -> FactorModel:
    """Train a model on all rows of ``ratings``, treating duplicate ratings as separate observations.

    With ``by_site``, indices are ordered by ``site`` instead of by id, so nearby entities share a block. Users mostly
    rate local businesses, so each vector is then shuffled to fewer blocks. The fitted vectors are unaffected.
    """
    encoded_ratings = EncodedRatings.of(ratings, hot_key_threshold, by_site=by_site)
    factors = encoded_ratings.iterate(
        encoded_ratings.starting_users(settings), settings, settings.max_iter
    )
    model = encoded_ratings.as_model(factors, settings)
    encoded_ratings.discard()
    discard(*factors.values())
    return model


def namespace_ids(ratings: DataFrame, scope_column: str) -> DataFrame:
    """Namespace user and business ids by ``scope_column``, replacing each with a struct of ``scope`` and ``id``.

    In explicit ALS, sets of ratings with disjoint ids are independent. A single fit on the result therefore trains a
    separate model per scope, distributed across the cluster even if scope sizes are skewed. The ``site`` column, if
    present, is namespaced too, so that geographically overlapping scopes do not share blocks.
    """
    if "site" in ratings.columns:
        ratings = ratings.withColumn(
            "site", F.expr(f"shiftleft(bigint(hash({scope_column})), 32) ^ site")
        )
    return ratings.withColumns(
        {
            f"{side}_id": F.expr(
                f"named_struct('scope', {scope_column}, 'id', {side}_id)"
            )
            for side in SIDES
        }
    )


def fold_in(
    ratings: DataFrame, business_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Compute ``features`` and ``n_ratings`` for the users in ``ratings``, holding ``business_factors`` fixed."""
    observations = skew_join(
        ratings, business_factors.select("business_id", "features"), "business_id"
    )
    return solve_vectors(observations, "user_id", settings).drop("explained")


def compute_score_contributions(
    ratings: DataFrame,
    recommendations: DataFrame,
    business_factors: DataFrame,
    settings: AlsSettings,
) -> DataFrame:
    """Decompose each recommendation score of a folded-in user into one ``contribution`` per business they rated.

    A user's vector is their inverse coefficient matrix times the star-weighted sum of the rated businesses' vectors. A
    score is therefore a sum over those businesses, which are returned as ``rated_business_id`` with ``stars_sum``.
    """
    vectors = business_factors.select("business_id", "features")
    rank = settings.rank
    inverses = inverse_systems(
        skew_join(ratings, vectors, "business_id"), "user_id", settings
    )
    product_exprs = (
        " + ".join(f"inverse[{i * rank + j}] * features[{j}]" for j in range(rank))
        for i in range(rank)
    )
    recommended = skew_join(recommendations, vectors, "business_id").join(
        inverses, "user_id"
    )
    recommended = recommended.selectExpr(
        *recommendations.columns, f"array({', '.join(product_exprs)}) AS pull"
    )
    rated = skew_join(aggregate_rating_cells(ratings), vectors, "business_id")
    rated = rated.withColumnRenamed("business_id", "rated_business_id")
    contribution = (F.col("stars_sum") * dot("pull", "features", rank)).alias(
        "contribution"
    )
    return skew_join(rated, recommended, "user_id").select(
        *recommendations.columns, "rated_business_id", "stars_sum", contribution
    )
