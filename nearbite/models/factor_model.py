"""Matrix factorisation model that predicts ratings as the dot product of user and business factor vectors."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.vectors import dot
from nearbite.models.settings import AlsSettings
from nearbite.operators.encoding import SIDES, lookup_entries
from nearbite.operators.joins import skew_join, union_by_name
from nearbite.operators.search import DotProduct, top_matches
from nearbite.sources.history import VersionStore
from nearbite.sources.outputs import OutputWriter
from nearbite.sources.tables import InputSource, InputPaths, locate, read_tables
from nearbite.workspace import materialize, materialize_with_metrics


class IncompleteModelError(ValueError):
    """Raised when a saved model is missing a table or has inconsistent vector lengths."""


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for users and businesses.

    ``users`` and ``businesses`` each contain the id, its integer index and a ``features`` vector of length ``rank``.
    Scores are not clipped to the star rating range.
    """

    users: DataFrame
    businesses: DataFrame
    rank: int
    settings: AlsSettings | None = None

    @classmethod
    def load(cls, spark: SparkSession, source: InputSource) -> FactorModel:
        """Load a model from a data directory containing its four tables, or from a versioned model directory."""
        source, settings = _resolve_latest_version(spark, source)
        (users, businesses), rank = load_vectors(spark, source, SIDES)
        return cls(users, businesses, settings.rank if settings else rank, settings)

    def save(
        self, writer: OutputWriter, version_number: int | None = None, **metrics
    ) -> None:
        """Save the factors, id dictionaries and settings as the latest version, which :meth:`load` picks up."""
        with VersionStore(writer).writing(version_number) as version:
            version.store(**self.tables())
            version.figures.update(
                settings=self.settings and asdict(self.settings), **metrics
            )

    def published(self, writer: OutputWriter) -> FactorModel:
        """:meth:`save` the model and reload it, returning what the serving jobs will read."""
        self.save(writer)
        return FactorModel.load(writer.spark, writer.location.path)

    def tables(self, *extra_columns: str) -> dict[str, DataFrame]:
        """Return the four tables used to save and export the model, each including ``extra_columns``."""
        tables = {}
        for side, vectors in self.sides().items():
            features = F.col("features").cast("array<float>")
            tables[f"saved_{side}_keys"] = vectors.select(
                f"{side}_idx", f"{side}_id", *extra_columns
            )
            tables[f"saved_{side}_factors"] = vectors.select(
                f"{side}_idx", features, *extra_columns
            )
        return tables

    def sides(self) -> dict[str, DataFrame]:
        return {"user": self.users, "business": self.businesses}

    def for_users(self, user_ids: DataFrame) -> FactorModel:
        """Return the model filtered to users whose ``user_id`` is in ``user_ids``."""
        return replace(
            self, users=lookup_entries(self.users, user_ids.select("user_id"))
        )

    def for_businesses(self, business_ids: DataFrame) -> FactorModel:
        """Return the model filtered to businesses whose ``business_id`` is in ``business_ids``."""
        return replace(
            self,
            businesses=lookup_entries(
                self.businesses, business_ids.select("business_id")
            ),
        )

    def score(
        self,
        pairs: DataFrame,
        output_column: str = "prediction",
        details: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Add a score for each (``user_id``, ``business_id``) pair, or null if either id is unknown to the model.

        ``details`` maps each side to a table with one row per id in ``pairs``. Its columns are added in the same joins.
        """
        return self._scored(pairs, output_column, "left", details)

    def score_coded(self, pairs: DataFrame) -> DataFrame:
        """Like :meth:`score`, for rows keyed by the model's much smaller integer indices. The output uses ids."""
        passthrough_columns = pairs.drop("user_idx", "business_idx").columns
        users, businesses = (
            vectors.selectExpr(f"{side}_idx", f"{side}_id", f"features AS _{side}")
            for side, vectors in self.sides().items()
        )
        # A sort-merge join keeps copies of each business vector adjacent, so they compress well in the next shuffle.
        scored = skew_join(pairs, businesses.hint("merge"), "business_idx", "left")
        scored = skew_join(scored, users, "user_idx", "left")
        return scored.select(
            "user_id",
            "business_id",
            *passthrough_columns,
            dot("_user", "_business", self.rank).alias("prediction"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``pairs``, dropping rows that the model cannot score."""
        return self._scored(pairs, "prediction", "inner", None)

    def recommend(
        self, k: int, *, exclude: DataFrame | None = None, with_codes: bool = False
    ) -> DataFrame:
        """Return the top ``k`` businesses per user as ``user_id``, ``rank``, ``business_id`` and ``score``.

        Ties are broken by ascending id. Pairs in ``exclude`` are skipped and do not count towards ``k``.
        """
        users, businesses = (
            as_vectors(self.sides()[side], side, with_codes) for side in SIDES
        )
        return top_matches(users, businesses, DotProduct(), k, exclude=exclude)

    def shortlisted(self, k: int, hit_share: float, sample_share: float) -> FactorModel:
        """Prune the model to candidate businesses covering about ``hit_share`` of all top-``k`` recommendations.

        Candidates come from the exact recommendations for a ``sample_share`` fraction of users, sampled by id hash. The
        fraction of sampled recommendations whose business appears only once estimates the miss rate for other users
        (Good-Turing estimate; Good 1953). The sample size doubles until the miss rate is low enough.
        """
        if not sample_share > 0:
            raise ValueError(
                f"the sampled share of users must be positive, not {sample_share}"
            )
        hash_fraction = F.expr("shiftrightunsigned(xxhash64(user_id), 11) / pow(2, 53)")
        miss_rate = F.expr("try_divide(count_if(count = 1), sum(count))")
        recommendations = []
        previous_share = 0.0
        while sample_share < 1:
            sample_model = replace(
                self,
                users=self.users.where(
                    (hash_fraction >= previous_share) & (hash_fraction < sample_share)
                ),
            )
            recommendations.append(
                materialize(sample_model.recommend(k).select("business_id"))
            )
            candidates, metrics = materialize_with_metrics(
                union_by_name(recommendations).groupBy("business_id").count(),
                missed=miss_rate,
            )
            if metrics["missed"] is not None and metrics["missed"] <= 1 - hit_share:
                return self.for_businesses(candidates)
            previous_share = sample_share
            sample_share = 2 * sample_share
        return self

    def audience(self, k: int) -> DataFrame:
        """Return the top ``k`` users per business as ``business_id``, ``rank``, ``user_id`` and ``score``."""
        return top_matches(
            as_vectors(self.businesses, "business"),
            as_vectors(self.users, "user"),
            DotProduct(),
            k,
        )

    def _scored(
        self,
        pairs: DataFrame,
        output_column: str,
        how: str,
        details: Mapping[str, DataFrame] | None,
    ) -> DataFrame:
        scored = pairs
        for side, vectors in self.sides().items():
            vectors = vectors.selectExpr(f"{side}_id", f"features AS _{side}")
            if details:
                vectors = details[side].join(vectors, f"{side}_id", "left")
            scored = skew_join(scored, vectors, f"{side}_id", how)
        detail_columns = [
            column
            for column in scored.columns
            if column not in (*pairs.columns, "_user", "_business")
        ]
        return scored.select(
            *pairs.columns,
            *detail_columns,
            dot("_user", "_business", self.rank).alias(output_column),
        )


def as_vectors(factors: DataFrame, side: str, with_codes: bool = False) -> DataFrame:
    """Project one side's factors to the schema that :func:`top_matches` expects."""
    return factors.selectExpr(
        f"{side}_id", *([f"{side}_idx"] if with_codes else []), "features AS vector"
    )


def load_vectors(
    spark: SparkSession, source: InputSource, sides: Sequence[str]
) -> tuple[list[DataFrame], int]:
    """Return the inner join of saved keys and factors for each of ``sides``, along with the model's rank."""
    source, _ = _resolve_latest_version(spark, source)
    try:
        tables = read_tables(spark, source, *_table_names(sides))
    except FileNotFoundError as error:
        raise IncompleteModelError(f"the model is incomplete: {error}") from error
    keys, factors = tables[0::2], tables[1::2]
    lengths = union_by_name(
        table.select(F.array_size("features").alias("length")) for table in factors
    )
    min_length, max_length = lengths.agg(F.min("length"), F.max("length")).first()
    if min_length != max_length:
        raise IncompleteModelError(
            f"the model mixes vectors of length {min_length} and {max_length}"
        )
    return [
        ids.join(vectors, f"{side}_idx")
        for side, ids, vectors in zip(sides, keys, factors)
    ], max_length or 1


def model_paths(spark: SparkSession, model_dir: str) -> dict[str, str]:
    """Return the paths of the four model tables in ``model_dir``, for use with other data in :class:`InputPaths`."""
    source, _ = _resolve_latest_version(spark, model_dir)
    return {name: locate(spark, source, name).path for name in _table_names(SIDES)}


def _table_names(sides: Sequence[str]) -> list[str]:
    return [
        f"saved_{side}_{suffix}" for side in sides for suffix in ("keys", "factors")
    ]


def _resolve_latest_version(
    spark: SparkSession, source: InputSource
) -> tuple[InputSource, AlsSettings | None]:
    """Return the latest completed version in ``source`` and its settings, or ``source`` itself if it is unversioned."""
    version = (
        None
        if isinstance(source, InputPaths)
        else VersionStore(OutputWriter(spark, os.fspath(source))).latest()
    )
    if version is None:
        return source, None
    settings = version.read_report().get("settings")
    return InputPaths(version.location.path), settings and AlsSettings(**settings)
