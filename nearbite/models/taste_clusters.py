"""k-means on the rows of the sparse rating matrix.

MLlib would store each centre as a dense vector over all businesses, and each user's ratings in a single record. Here
both remain DataFrames, and the assignment and update steps are each a join followed by an aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.joins import skew_join
from nearbite.workspace import discard, materialize, materialize_with_metrics

# Squared distances are rounded to this many decimal places before comparison.
_DECIMALS = 10


@dataclass(frozen=True)
class TasteClusters:
    """Result of clustering users by their ratings.

    ``members`` has ``user_id``, ``n_businesses``, ``cluster`` and the ``sq_distance`` to the cluster centre.
    ``centres`` has the cluster means as ``cluster``, ``business_id`` and ``weight``, omitting zero weights. If
    ``converged`` is false, both come from the last iteration before the limit was reached.
    """

    members: DataFrame
    centres: DataFrame
    converged: bool


def cluster_tastes(
    cells: DataFrame, k: int, tolerance: float, max_iter: int
) -> TasteClusters:
    """Cluster users by their L2-normalised rating vectors from ``cells``. Users with an all-zero vector are excluded.

    Iteration stops when at most a ``tolerance`` fraction of users is closer to another cluster's centre. There are
    fewer than ``k`` clusters only if there are fewer distinct vectors.
    """
    if max_iter < 1:
        raise ValueError("k-means needs at least one iteration")
    norms = (
        cells.groupBy("user_id")
        .agg(F.expr("sqrt(sum(pow(stars_sum, 2)))").alias("length"))
        .where("length > 0")
    )
    normalised = skew_join(cells, norms, "user_id").selectExpr(
        "user_id", "business_id", "stars_sum / length AS value"
    )
    space = _ClusteringSpace(materialize(normalised), k)

    centres = space.first_centres()
    members, sizes, _ = space.assign(centres)
    for _ in range(max_iter):
        members, sizes = space.fill_empty_clusters(members, sizes, centres)
        stale_tables = members, centres.table
        assignments = members.selectExpr("user_id", "nearest AS cluster")
        centres = space.means(assignments, sizes)
        members, sizes, n_misplaced = space.assign(centres, assignments)
        discard(*stale_tables)
        if converged := n_misplaced <= tolerance * sum(sizes):
            break

    weights = centres.table.select(
        "business_id", F.posexplode("weights").alias("cluster", "weight")
    )
    return TasteClusters(
        members.select("user_id", "n_businesses", "cluster", "sq_distance"),
        weights.where("weight != 0").select("cluster", "business_id", "weight"),
        converged,
    )


@dataclass(frozen=True)
class _Centres:
    """Cluster centres stored as one ``weights`` array per business, plus the squared norm of each centre."""

    table: DataFrame
    sq_lengths: list[float]


@dataclass(frozen=True)
class _ClusteringSpace:
    cells: DataFrame
    k: int

    def first_centres(self) -> _Centres:
        """Initialise centres at the origin and the basis vectors of the businesses with the largest sums of squares.

        Sparse rows are nearly all orthogonal, so centres seeded from individual users would get almost no members.
        """
        sums_of_squares = self.cells.groupBy("business_id").agg(
            F.expr("round(sum(value * value), 6)").alias("mass")
        )
        top_businesses = sums_of_squares.orderBy(F.desc("mass"), "business_id").limit(
            self.k - 1
        )
        axes = top_businesses.agg(
            F.expr("sort_array(collect_list(business_id))").alias("ids")
        )
        axes = axes.select(F.posexplode("ids").alias("place", "business_id"))
        return self._centres(
            axes.selectExpr(
                "business_id", self._each("double(place + 1 = {c})", "weights")
            )
        )

    def means(self, assignments: DataFrame, sizes: list[int]) -> _Centres:
        assigned_cells = skew_join(self.cells, assignments, "user_id")
        sums = assigned_cells.groupBy("business_id").agg(
            F.expr(self._each("sum(if(cluster = {c}, value, 0))", "sums"))
        )
        weights = self._each("sums[{c}] / greatest(sizes[{c}], 1)", "weights")
        return self._centres(
            sums.withColumn("sizes", F.lit(sizes)).selectExpr("business_id", weights)
        )

    def assign(
        self, centres: _Centres, assignments: DataFrame | None = None
    ) -> tuple[DataFrame, list[int], int]:
        """Return each user's current and ``nearest`` cluster, the new cluster sizes and the reassignment count."""
        dot_products = F.expr(
            self._each("zeroifnull(sum(value * weights[{c}]))", "dots")
        )
        users = skew_join(self.cells, centres.table, "business_id", "left").groupBy(
            "user_id"
        )
        users = users.agg(F.count("*").alias("n_businesses"), dot_products)
        users = (
            users.withColumn("cluster", F.lit(0))
            if assignments is None
            else users.join(assignments, "user_id")
        )
        members = (
            users.withColumn("sq_lengths", F.lit(centres.sq_lengths))
            .withColumn(
                "distances",
                F.expr(
                    "zip_with(dots, sq_lengths, (dot, sq) -> greatest(1 - 2 * dot + sq, 0))"
                ),
            )
            .withColumn(
                "compared",
                F.expr(
                    f"transform(distances, distance -> rint(distance * 1e{_DECIMALS}D))"
                ),
            )
            .selectExpr(
                "user_id",
                "n_businesses",
                "cluster",
                "distances[cluster] AS sq_distance",
                "int(array_position(compared, array_min(compared))) - 1 AS nearest",
                "array_min(compared) AS remoteness",
            )
        )
        members, metrics = materialize_with_metrics(
            members,
            sizes=F.expr(self._each("count_if(nearest = {c})", "sizes")),
            n_misplaced=F.expr("count_if(nearest != cluster)"),
        )
        return members, list(metrics["sizes"]), metrics["n_misplaced"]

    def fill_empty_clusters(
        self, members: DataFrame, sizes: list[int], centres: _Centres
    ) -> tuple[DataFrame, list]:
        """Reseed each empty cluster with the user furthest from their nearest centre."""
        while 0 in sizes:
            furthest_user = (
                members.where("remoteness > 0")
                .orderBy(F.desc("remoteness"), "user_id")
                .first()
            )
            if furthest_user is None:
                break
            user_cells = self.cells.where(F.col("user_id") == furthest_user.user_id)
            weights = self._each(
                f"zeroifnull(if({{c}} = {sizes.index(0)}, value, weights[{{c}}]))",
                "weights",
            )
            centres = self._centres(
                centres.table.join(user_cells, "business_id", "full").selectExpr(
                    "business_id", weights
                )
            )
            members, sizes, _ = self.assign(centres)
        return members, sizes

    def _centres(self, weights: DataFrame) -> _Centres:
        sq_lengths = F.expr(
            self._each("zeroifnull(sum(pow(weights[{c}], 2)))", "sq_lengths")
        )
        table, metrics = materialize_with_metrics(weights, sq_lengths=sq_lengths)
        return _Centres(table, list(metrics["sq_lengths"]))

    def _each(self, template: str, alias: str) -> str:
        """Build a SQL array expression named ``alias`` by formatting ``template`` with each cluster index ``c``."""
        return f"array({', '.join(template.format(c=cluster) for cluster in range(self.k))}) AS {alias}"
