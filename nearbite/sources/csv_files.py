"""Read and write CSV files with a header, using a dialect that round-trips free text losslessly."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from nearbite.sources.schemas import to_ddl, quoted, require_columns

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Allow multiline records and fail fast on malformed values.
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "mode": "FAILFAST"}
# Spark's parser substitutes this for every empty field, which gives an unnamed column a name for header validation.
_EMPTY_SENTINEL = "\ufdd0"
_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class Header:
    """The header line of a CSV file, excluding the trailing LF."""

    line: str

    @property
    def names(self) -> list[str]:
        return next(csv.reader([self.line.removeprefix("\ufeff").removesuffix("\r")]))

    def read(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        schema: Mapping[str, str],
    ) -> DataFrame:
        """Read the files at ``path`` using this header's column order. A file with a different header fails the read.

        The line separator is always LF, since Spark would otherwise also normalise CRLF to LF inside quoted fields. The
        CR of a CRLF line ending therefore remains in the last field, and :meth:`columns` strips it.
        """
        require_columns(self.names, schema, path)
        file_schema = {
            name or _EMPTY_SENTINEL: schema.get(name, "string") for name in self.names
        }
        options = dict(
            _READ_OPTIONS,
            enforceSchema="false",
            lineSep="\n",
            nullValue=_EMPTY_SENTINEL,
            emptyValue=_EMPTY_SENTINEL,
        )
        if self.line.endswith("\r"):
            file_schema.popitem()
            file_schema[self._last_field], options["comment"] = "string", "\r"
        return reader.schema(to_ddl(file_schema)).options(**options).csv(path)

    def columns(self, schema: Mapping[str, str]) -> list[Column]:
        columns = {name: F.col(quoted(name or _EMPTY_SENTINEL)) for name in schema}
        if self.line.endswith("\r") and (last_column := self.names[-1]) in schema:
            text = F.regexp_replace(quoted(self._last_field), r"\r\z", "")
            columns[last_column] = F.nullif(text, F.lit("")).cast(schema[last_column])
        return [column.alias(name or "_c0") for name, column in columns.items()]

    @property
    def _last_field(self) -> str:
        return self.names[-1] + "\r" * (not self.line.endswith('"\r'))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    *,
    same_header: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns, matched by name against each file's header, or all columns with inferred types.

    Schema inference requires the same column order in every file. Multiline CSV files are not splittable, so each is
    read by a single task and large inputs should be spread over many files.

    Detecting each file's header requires a full scan. Set ``same_header`` to skip it for files known to share a header,
    such as the output of a single write; a file whose columns do differ then fails at read time.
    """
    default_header = read_first_header(spark, path)
    mismatched_headers = (
        {}
        if same_header
        else _find_mismatched_headers(
            spark, path, default_header, list(schema or default_header.names)
        )
    )
    if schema is None:
        if any(header.names != default_header.names for header in mismatched_headers):
            raise ValueError(
                f"the files in {path} have different headers, so their types must be declared"
            )
        inferred_df = spark.read.csv(path, inferSchema=True, **_READ_OPTIONS)
        schema = {
            name: data_type
            for name, (_, data_type) in zip(default_header.names, inferred_df.dtypes)
        }
    file_filters = {
        header: F.col(_FILE_PATH_COLUMN).isin(files)
        for header, files in mismatched_headers.items()
    }
    file_filters[default_header] = ~reduce(
        Column.__or__, file_filters.values(), F.lit(False)
    )

    def read_matching_files(header: Header) -> DataFrame:
        return (
            header.read(spark.read, path, schema)
            .where(file_filters[header])
            .select(header.columns(schema))
        )

    return reduce(DataFrame.union, map(read_matching_files, file_filters))


def read_first_header(spark: SparkSession, path: str) -> Header:
    """Return the header of one of the files at ``path``."""
    first_row = (
        spark.read.text(path, lineSep="\n").where("value NOT IN ('', '\r')").first()
    )
    return Header(first_row.value if first_row else "")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of CSV files, each with a header. Sort order is preserved across files, in file name order."""
    rows.write.options(**_DIALECT).csv(path, lineSep="\n")


def _find_mismatched_headers(
    spark: SparkSession, path: str, expected: Header, names: Sequence[str]
) -> dict[Header, list[str]]:
    """Group files by header (the first line with all ``names``), omitting ``expected``. Collects only headers and paths."""
    lines = spark.read.text(path, lineSep="\n")
    if len(lines.inputFiles()) < 2:
        return {}
    for name in names:
        lines = lines.where(F.col("value").contains(name))
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines = lines.withColumns(
        {"file": F.col(_FILE_PATH_COLUMN), "place": line_position}
    )
    mismatched_df = (
        lines.groupBy("file")
        .agg(F.min_by("value", "place").alias("line"))
        .where(F.col("line") != expected.line)
    )
    return {
        Header(line): files
        for line, files in mismatched_df.groupBy("line")
        .agg(F.collect_list("file"))
        .collect()
    }
