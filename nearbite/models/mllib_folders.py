"""Import saved MLlib ALS models, which store factors by integer index without the original ids."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.location import Location
from nearbite.models.factor_model import FactorModel, IncompleteModelError
from nearbite.operators.encoding import SIDES
from nearbite.workspace import map_concurrently, materialize, materialize_with_metrics

_MODEL_SUBFOLDERS = ("metadata", "userFactors", "itemFactors")


class AmbiguousCodesError(ValueError):
    """Raised when the mapping between ids and indices in the encoded ratings is not one-to-one."""


def import_model(
    spark: SparkSession, model_dir: str, encoded_ratings: DataFrame
) -> tuple[FactorModel, dict[str, dict[str, int]]]:
    """Load the MLlib model in ``model_dir`` and attach the ids and ``n_ratings`` derived from ``encoded_ratings``.

    Also returns the number of unmatched indices dropped per side, as ``n_without_id`` and ``n_without_features``.
    """
    if missing := [
        subfolder
        for subfolder in _MODEL_SUBFOLDERS
        if not (Location(spark, model_dir) / subfolder).glob("[^_.]*")
    ]:
        raise IncompleteModelError(
            f"the model in {model_dir} lacks {', '.join(missing)}"
        )
    als_model = ALSModel.load(model_dir)
    factors = {"user": als_model.userFactors, "business": als_model.itemFactors}
    encoded_ratings = materialize(encoded_ratings)

    def attach_ids(side: str) -> tuple[DataFrame, dict[str, int]]:
        index_column = f"{side}_idx"
        id_column = f"{side}_id"
        keys = materialize(
            encoded_ratings.groupBy(index_column, id_column)
            .agg(F.count("*").alias("n_ratings"))
            .dropna()
        )
        for column in (index_column, id_column):
            if duplicate := keys.groupBy(column).count().where("count > 1").first():
                raise AmbiguousCodesError(
                    f"{column} {duplicate[column]} comes with {duplicate['count']} different partners"
                )
        joined, unmatched_counts = materialize_with_metrics(
            keys.join(
                factors[side].selectExpr(f"bigint(id) AS {index_column}", "features"),
                index_column,
                "full",
            ),
            n_without_id=F.count_if(F.isnull(id_column)),
            n_without_features=F.count_if(F.isnull("features")),
        )
        return joined.dropna(), unmatched_counts

    (users, businesses), unmatched_counts = zip(
        *map_concurrently(spark, attach_ids, SIDES)
    )
    return FactorModel(users, businesses, als_model.rank), dict(
        zip(SIDES, unmatched_counts)
    )
