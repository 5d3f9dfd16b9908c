"""Dictionary encoding of ids as dense integer codes.

A *side* is ``user`` or ``business``. Its ids are in the column ``<side>_id`` and its codes in ``<side>_idx``.
Dictionaries are distributed tables: they are built, stored and applied without being collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.joins import broadcast_limit, skew_join
from nearbite.operators.numbering import add_global_row_index

SIDES = ("user", "business")
OTHER_SIDE = {"user": "business", "business": "user"}

# Approximate size of one (id, code) entry, and the maximum number of entries in a task's hash table.
_BYTES_PER_ENTRY = 40
_HASH_ENTRIES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class IdDictionaries:
    """Id-to-code dictionaries for one or both sides of a table.

    ``entries`` has ``side``, ``entity_id``, ``idx`` and ``n_rows``, the number of source rows with that id. Per side,
    ``sizes`` counts the distinct ids, ``total_rows`` their rows and ``most_rows`` the rows of the most frequent id.
    """

    entries: DataFrame
    sizes: dict[str, int]
    total_rows: dict[str, int]
    most_rows: dict[str, int]

    def of(self, side: str, *extra_exprs: str) -> DataFrame:
        """Select one side's codes and ids, plus the SQL expressions ``extra_exprs`` evaluated over ``entries``."""
        entries = self.entries.where(f"side = '{side}'")
        return entries.selectExpr(
            f"idx AS {side}_idx", f"entity_id AS {side}_id", *extra_exprs
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return each side's dictionary, keyed by its output table name."""
        return {f"{side}_keys": self.of(side) for side in self.sizes}

    def encode(self, df: DataFrame) -> DataFrame:
        """Add each side's code to ``df``. A null or unknown id gets a null code."""
        for side in self.sizes:
            df = skew_join(df, self.for_lookups(side), f"{side}_id", "left")
        return df

    def for_lookups(self, side: str, *extra_exprs: str) -> DataFrame:
        """Return :meth:`of`, with a join hint if large. A shuffle hash join is preferred to avoid sorting and spilling.

        Size is estimated from the entry count. Spark uses file sizes, which can be far smaller for sorted ids.
        """
        spark = self.entries.sparkSession
        n_entries = self.sizes[side]
        lookup = self.of(side, *extra_exprs)
        fits_in_memory = n_entries <= _HASH_ENTRIES_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        exceeds_broadcast_limit = n_entries * _BYTES_PER_ENTRY > broadcast_limit(spark)
        return (
            lookup.hint("shuffle_hash" if fits_in_memory else "merge")
            if exceeds_broadcast_limit
            else lookup
        )


def build_dictionaries(
    df: DataFrame,
    sides: Sequence[str] = SIDES,
    *,
    by_frequency: bool = False,
    by_site: bool = False,
) -> IdDictionaries:
    """Assign zero-based codes to each side's distinct non-null ids in a single pass over ``df``.

    Ids are sorted in code-point order. ``by_frequency`` sorts by descending frequency instead, breaking ties by id.
    ``by_site`` makes the ``site`` of one of each id's rows the primary sort key.
    """
    order_by = [F.desc("n_rows"), "entity_id"] if by_frequency else ["entity_id"]
    order_by = ["side", "site", *order_by] if by_site else ["side", *order_by]
    stats = ("count", "sum", "max")
    metric_exprs = {
        f"{side}_{stat}": F.expr(
            f"coalesce({stat}(if(side = '{side}', n_rows, NULL)), 0)"
        )
        for side in sides
        for stat in stats
    }
    indexed, metrics = add_global_row_index(
        count_ids(df, sides, with_site=by_site), order_by, "idx", **metric_exprs
    )
    sizes, total_rows, max_rows = (
        {side: metrics[f"{side}_{stat}"] for side in sides} for stat in stats
    )
    return IdDictionaries(
        _rebase_codes_per_side(indexed, sizes, dict.fromkeys(sides, 0)),
        sizes,
        total_rows,
        max_rows,
    )


def encode_new_ids(entries: DataFrame, df: DataFrame) -> DataFrame:
    """Assign codes to the ids in ``df`` that are missing from ``entries``.

    ``entries`` and the result both have ``side``, ``entity_id`` and ``idx``. New codes start after each side's maximum
    code, in code-point order of the ids. Gaps are not filled.
    """
    max_codes = dict(entries.groupBy("side").agg(F.max("idx")).collect())
    new_ids = (
        count_ids(df).drop("n_rows").join(entries, ["side", "entity_id"], "left_anti")
    )
    count_exprs = {side: F.count_if(F.col("side") == side) for side in SIDES}
    indexed, sizes = add_global_row_index(
        new_ids, ["side", "entity_id"], "idx", **count_exprs
    )
    return _rebase_codes_per_side(
        indexed, sizes, {side: max_codes.get(side, -1) + 1 for side in SIDES}
    )


def count_ids(
    df: DataFrame, sides: Sequence[str] = SIDES, *, with_site: bool = False
) -> DataFrame:
    """Count the rows for each distinct non-null id, returning ``side``, ``entity_id`` and ``n_rows``.

    ``with_site`` adds the ``site`` of one of the id's rows, chosen by hash, so likely from an area where it has many.
    """
    stack_args = ", ".join(f"'{side}', {side}_id" for side in sides)
    ids = df.selectExpr(
        f"stack({len(sides)}, {stack_args}) AS (side, entity_id)",
        *(["site"] if with_site else []),
    )
    site_aggs = (
        [F.expr("min_by(site, hash(entity_id, site)) AS site")] if with_site else []
    )
    return (
        ids.where("entity_id IS NOT NULL")
        .groupBy("side", "entity_id")
        .agg(F.count("*").alias("n_rows"), *site_aggs)
    )


def select_entities(df: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    """Project one side to ``side``, ``entity_id`` and the SQL ``extra_exprs``, for a union with the other side."""
    return df.selectExpr(f"'{side}' AS side", f"{side}_id AS entity_id", *extra_exprs)


def lookup_entries(dictionary: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``dictionary`` entries for the ids or codes in the single column of ``keys``, skipping unknowns."""
    return dictionary.join(keys.distinct(), keys.columns, "left_semi")


def decode(df: DataFrame, dictionary: DataFrame, side: str) -> DataFrame:
    """Add one side's ids to ``df`` by joining on its codes. Rows with an unknown code are dropped."""
    return skew_join(df, dictionary.select(f"{side}_idx", f"{side}_id"), f"{side}_idx")


def _rebase_codes_per_side(
    indexed: DataFrame, sizes: dict[str, int], start_codes: dict[str, int]
) -> DataFrame:
    """Convert a global index, ordered by side name, into per-side codes that begin at ``start_codes``."""
    offsets = {
        side: start_codes[side] - sum(sizes[other] for other in sizes if other < side)
        for side in sizes
    }
    cases = " ".join(
        f"WHEN '{side}' THEN {offset}L" for side, offset in offsets.items()
    )
    return indexed.withColumn("idx", F.expr(f"idx + CASE side {cases} END"))
