"""Baseline model that predicts a rating as the global mean plus a user bias and a business bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearbite.models.training import HOT_RATINGS_THRESHOLD, EncodedRatings
from nearbite.operators.encoding import select_entities
from nearbite.operators.joins import skew_join, union_by_name
from nearbite.workspace import discard, materialize, materialize_with_metrics


def fit_biases(
    ratings: DataFrame,
    damping: float,
    tolerance: float = 3e-7,
    hot_ratings: int = HOT_RATINGS_THRESHOLD,
) -> DataFrame:
    """Fit user and business biases by least squares, with ``damping`` as the L2 regularisation strength.

    Returns ``side``, ``entity_id``, ``n_ratings`` and ``adjusted_stars`` (the global mean plus the bias).

    User biases have a closed form given the business biases, so only the latter are solved for, using preconditioned
    conjugate gradients. This takes far fewer passes than alternating updates. Iteration stops when an alternating
    update would change no business bias by more than ``tolerance`` stars.
    """
    if not damping > 0:
        raise ValueError("the biases are unique only with a positive damping")
    encoded = EncodedRatings.of(ratings, hot_ratings)
    encoded_df = encoded.rows
    global_mean = encoded.rows.agg(F.expr("zeroifnull(avg(stars))")).first()[0]
    mean_sql, damping = f"{global_mean!r}D", f"{float(damping)!r}D"

    def sum_residuals(df: DataFrame, value_sql: str, output_col: str) -> DataFrame:
        """Sum ``value_sql`` per business after subtracting each user's damped mean (the user bias)."""
        df = df.selectExpr(
            "user_idx", "business_idx", "user_is_hot", f"{value_sql} AS value"
        )
        # A window computes totals for non-hot users in one shuffle. Hot users use partial aggregation and a join.
        user_window = Window.partitionBy("user_idx")
        aggs = {"total": F.sum("value"), "n": F.count("*")}
        with_totals = df.where("NOT user_is_hot").withColumns(
            {key: agg.over(user_window) for key, agg in aggs.items()}
        )
        if "user" in encoded.hot_sides:
            hot_df = df.where("user_is_hot")
            hot_totals = hot_df.groupBy("user_idx").agg(
                *(agg.alias(key) for key, agg in aggs.items())
            )
            with_totals = with_totals.union(skew_join(hot_df, hot_totals, "user_idx"))
        residual_sum = F.expr(f"sum(value - total / (n + {damping})) AS {output_col}")
        return with_totals.groupBy("business_idx").agg(
            residual_sum, F.expr(f"count(*) + {damping} AS weight")
        )

    state = sum_residuals(encoded_df, f"stars - {mean_sql}", "residual")
    state = stored = materialize(
        state.selectExpr(
            "business_idx", "0D bias", "residual", "residual / weight direction"
        )
    )
    while True:
        matvec = sum_residuals(
            skew_join(encoded_df, state, "business_idx"), "direction", "passed_on"
        )
        step_df = state.join(matvec, "business_idx").selectExpr(
            "*", f"passed_on + {damping} * direction AS effect"
        )
        previous = stored
        stored, stats = materialize_with_metrics(
            step_df,
            largest_move=F.expr("zeroifnull(max(abs(residual / weight)))"),
            residual=F.expr("sum(residual * residual / weight)"),
            curvature=F.expr("sum(direction * effect)"),
            cross=F.expr("sum(residual * effect / weight)"),
            effect=F.expr("sum(effect * effect / weight)"),
        )
        discard(previous)
        alpha = stats["residual"] / stats["curvature"] if stats["curvature"] else 0.0
        beta = (
            max(
                0.0,
                1
                - alpha
                * (2 * stats["cross"] - alpha * stats["effect"])
                / stats["residual"],
            )
            if alpha
            else 0.0
        )
        state = stored.selectExpr(
            "business_idx",
            f"bias + {alpha!r}D * direction AS bias",
            f"residual - {alpha!r}D * effect AS residual",
            f"(residual - {alpha!r}D * effect) / weight + {beta!r}D * direction AS direction",
        )
        if stats["largest_move"] <= tolerance:
            break

    users = skew_join(encoded_df, state, "business_idx").groupBy("user_idx")
    users = users.agg(
        F.expr(f"sum(stars - {mean_sql} - bias) / (count(*) + {damping}) AS bias")
    )
    return union_by_name(
        select_entities(
            encoded.dictionaries.of(side, "n_rows").join(biases, f"{side}_idx"),
            side,
            "n_rows AS n_ratings",
            f"{mean_sql} + bias AS adjusted_stars",
        )
        for side, biases in (("user", users), ("business", state))
    )
