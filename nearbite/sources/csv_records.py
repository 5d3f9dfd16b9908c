"""Parse CSV records into typed rows, each with a validation status."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.csv_text import field_text, parse_as, split_fields
from nearbite.functions.planning import evaluate_once


def parse_csv_records(
    records: DataFrame,
    record_column: str,
    schema: Mapping[str, str],
    field_indices: Mapping[str, Column],
    n_fields: Column,
    bad_value_status: str,
) -> DataFrame:
    """Replace the raw text in ``record_column`` with ``status``, the ``schema`` columns and ``rejected_text``.

    ``field_indices`` maps each column to its 0-based field index, or -1 if it is absent. The first column is the id.
    ``status`` is the first match among ``malformed`` (invalid quoting, or a field count other than ``n_fields``),
    ``missing_id``, ``bad_value_status`` (a value that cannot be parsed as its type) and ``ok``. Typed values are set
    only for ``ok`` rows, and ``rejected_text`` only for the rest.
    """
    passthrough_columns = [name for name in records.columns if name != record_column]
    raw_values = {
        f"{name}_text": field_text(F.get("fields", field_indices[name]))
        for name in schema
    }
    typed_values = {
        name: parse_as(F.col(f"{name}_text"), data_type)
        for name, data_type in schema.items()
    }
    has_bad_value = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)"
        for name, data_type in schema.items()
        if data_type != "string"
    )
    status = (
        F.when(
            F.isnull("fields") | ~F.array_size("fields").eqNullSafe(n_fields),
            "malformed",
        )
        .when(F.isnull(next(iter(schema))), "missing_id")
        .when(F.expr(has_bad_value), bad_value_status)
        .otherwise("ok")
    )
    return (
        records.withColumn("fields", evaluate_once(split_fields(F.col(record_column))))
        .withColumns(raw_values)
        .withColumns(typed_values)
        .withColumn("status", evaluate_once(status))
        .selectExpr(
            *passthrough_columns,
            "status",
            *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in schema),
            f"if(status = 'ok', NULL, {record_column}) AS rejected_text",
        )
    )
