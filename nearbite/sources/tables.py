"""Locate input tables and read them with their declared schemas.

A table named ``reviews`` resolves to the first of ``reviews.parquet``, ``reviews.csv`` and ``reviews`` that exists in
the data directory, as either a file or a directory. Paths ending in ``.parquet`` are read as Parquet. All others are
read as CSV with a header, except for the three raw inputs, which are read as text:

``business_lines``
    CSV files, one row per line, numbered by file name and position within the file.
``review_files`` and ``submissions``
    CSV files and JSON documents, one row per file. The ID is a hash of its path; the timestamp is its modification time.

Rows from raw files also include their file path in ``source``, so quarantined records can be traced to their origin.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.location import Location
from nearbite.operators.numbering import add_global_row_index
from nearbite.sources import csv_files
from nearbite.sources.schemas import (
    ENCODED_RATING_SCHEMA,
    RATING_SCHEMA,
    SCHEMAS,
    to_ddl,
    require_columns,
)
from nearbite.workspace import map_concurrently

_WHOLE_FILE_INPUTS = ("review_files", "submissions")
_RAW_INPUTS = ("business_lines", *_WHOLE_FILE_INPUTS)
_SOURCE_PATH_EXPR = "_metadata.file_path AS source"


@dataclass(frozen=True)
class InputPaths:
    """A data directory with optional per-table overrides in ``paths``."""

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)


InputSource = str | os.PathLike | InputPaths


def locate(spark: SparkSession, data: InputSource, name: str) -> Location:
    """Resolve the location of the table ``name``."""
    inputs = data if isinstance(data, InputPaths) else InputPaths(os.fspath(data))
    if name in inputs.paths:
        return Location(spark, inputs.paths[name])
    if inputs.folder is not None:
        for suffix in (".parquet", ".csv", ""):
            if (
                location := Location(spark, inputs.folder) / f"{name}{suffix}"
            ).exists():
                return location
    raise FileNotFoundError(f"no table {name} in {inputs.folder or 'the given paths'}")


def get_table_fingerprints(
    spark: SparkSession, data: InputSource, *names: str
) -> list[list]:
    """Return a fingerprint for each table, used to detect input changes between runs."""
    return [locate(spark, data, name).signature() for name in names]


def read_table(spark: SparkSession, data: InputSource, name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise an error if the table or a column is missing."""
    location = locate(spark, data, name)
    if name not in _RAW_INPUTS or _is_parquet(location):
        return read_columns(location, SCHEMAS[name])
    if name in _WHOLE_FILE_INPUTS:
        return _one_row_per_file(spark.read.text(location.path, wholetext=True), name)
    return _add_line_ids(spark.read.text(location.path))


def read_tables(spark: SparkSession, data: InputSource, *names: str) -> list[DataFrame]:
    """Read several tables with :func:`read_table`, listing files and validating columns concurrently."""
    return map_concurrently(spark, lambda name: read_table(spark, data, name), names)


def stream_table(
    spark: SparkSession, data: InputSource, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read an input table as a file stream, passing ``options`` to the file source."""
    location = locate(spark, data, name)
    schema = SCHEMAS[name]
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    source_path = (
        location.parent / f"{{{location.name}}}" if location.is_file() else location
    ).path
    reader = spark.readStream.options(**options)
    if _is_parquet(location):
        if location.is_file() or location.glob("[^_.]*"):
            require_columns(
                spark.read.parquet(location.path).columns, schema, location.path
            )
        return reader.schema(to_ddl(schema)).parquet(source_path)
    if name in _WHOLE_FILE_INPUTS:
        return _one_row_per_file(reader.text(source_path, wholetext=True), name)
    header = csv_files.read_first_header(spark, location.path)
    return header.read(reader, source_path, schema).select(header.columns(schema))


def read_prepared_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings written by a preparation job, using the encoded indices as IDs if the original IDs are absent.

    If there is no ``review_id``, a composite key of user and business is used for the train/test split.
    """
    location = Location(spark, path)
    columns = (
        spark.read.parquet(path).columns
        if _is_parquet(location)
        else csv_files.read_first_header(spark, path).names
    )
    schema = RATING_SCHEMA if "user_id" in columns else ENCODED_RATING_SCHEMA
    business_col, user_col, _ = schema
    review_id_expr = f"concat_ws(':', {user_col}, {business_col})"
    if "review_id" in columns:
        schema = {**schema, "review_id": "string"}
        review_id_expr = "review_id"
    return read_columns(location, schema).selectExpr(
        f"{review_id_expr} AS review_id",
        f"string({user_col}) AS user_id",
        f"string({business_col}) AS business_id",
        "stars",
    )


def read_columns(location: Location, schema: Mapping[str, str]) -> DataFrame:
    """Read and cast the columns in ``schema`` from Parquet or CSV. Raise an error if any is missing."""
    if not _is_parquet(location):
        return csv_files.read_csv(location.spark, location.path, schema)
    df = location.spark.read.parquet(location.path)
    require_columns(df.columns, schema, location.path)
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def _is_parquet(location: Location) -> bool:
    return location.name.endswith(".parquet")


def _one_row_per_file(files: DataFrame, name: str) -> DataFrame:
    id_col, timestamp_col, content_col = SCHEMAS[name]
    return files.selectExpr(
        f"xxhash64(_metadata.file_path) AS {id_col}",
        f"convert_timezone('UTC', CAST(_metadata.file_modification_time AS timestamp_ntz)) AS {timestamp_col}",
        f"value AS {content_col}",
        _SOURCE_PATH_EXPR,
    )


def _add_line_ids(lines: DataFrame) -> DataFrame:
    with_position = lines.selectExpr(
        "value AS line", _SOURCE_PATH_EXPR, "_metadata.file_block_start AS block"
    )
    with_position = with_position.withColumn("place", F.monotonically_increasing_id())
    indexed_lines, _ = add_global_row_index(
        with_position, ["source", "block", "place"], "line_id"
    )
    return indexed_lines.select("line_id", "line", "source")
