"""Crash-safe, versioned storage for results that accumulate across runs.

Versions are stored as numbered output folders. A version is committed only once its report is written, so readers never
see a partial version. Each store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.ranking import latest_per_key
from nearbite.sources.outputs import REPORT_FILENAME, OutputWriter


class VersionStore:
    """Stores numbered versions of a model or table, or the micro-batches of a stream."""

    def __init__(self, folder: OutputWriter):
        self.folder = folder

    def __getitem__(self, version_id: int) -> OutputWriter:
        return self.folder / f"v{version_id:06d}"

    def finished(self, required_entry: str = REPORT_FILENAME) -> list[int]:
        """Return the sorted ids of the committed versions that contain ``required_entry``."""
        matches = (
            self.folder.location.glob(f"v[0-9]*/{entry}")
            for entry in {REPORT_FILENAME, required_entry}
        )
        return sorted(
            set.intersection(
                *(
                    {int(entry.parent.name[1:]) for entry in entries}
                    for entries in matches
                )
            )
        )

    def latest(self) -> OutputWriter | None:
        version_ids = self.finished()
        return self[version_ids[-1]] if version_ids else None

    def next_number(self) -> int:
        return max(self.finished(), default=-1) + 1

    @contextmanager
    def writing(self, version_id: int | None = None) -> Iterator[OutputWriter]:
        """Write the next version, or overwrite ``version_id``. Commits when the block exits without error."""
        version = self[self.next_number() if version_id is None else version_id]
        version.location.vacated()
        yield version
        version.report()

    def read_all(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the union of table ``name`` across all committed versions. The result is empty if there are none."""
        entry = f"{name}.{file_format}"
        paths = [
            (self[version_id].location / entry).path
            for version_id in self.finished(entry)
        ]
        return self.folder.spark.read.schema(schema).load(paths, file_format)


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by upserts.

    An upsert writes only its own rows as a delta, so it is cheap regardless of table size. After ``max_upserts``
    deltas, the next upsert compacts the table into a full snapshot to keep reads fast.

    The current row for a key is the one with the greatest ``recency_columns`` values, with ties going to the latest
    upsert. Upserts are therefore idempotent.
    """

    def __init__(
        self,
        folder: OutputWriter,
        keys: Sequence[str],
        recency_columns: Sequence[str] = (),
        max_upserts: int = 16,
    ):
        self.history = VersionStore(folder)
        self.keys = list(keys)
        self.recency = [*recency_columns, "_version"]
        self.max_upserts = max_upserts

    def exists(self) -> bool:
        return bool(self.history.finished())

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        """Return the current rows. A table that does not exist yet reads as empty if ``fallback_schema`` is given."""
        if paths := self._live_paths():
            return self._merged(paths).drop("_version")
        if fallback_schema is None:
            raise FileNotFoundError(
                f"no table has been stored in {self.history.folder.location.path}"
            )
        return self.history.read_all("rows", fallback_schema)

    def starting_from(self, initial_df: DataFrame) -> DataFrame:
        """Return the current rows, first initialising the table from ``initial_df`` if it does not exist."""
        return self.read() if self.exists() else self.upsert(initial_df)

    def upsert(
        self, rows: DataFrame, version_id: int | None = None, **extra_tables: DataFrame
    ) -> DataFrame:
        """Write ``rows``, which must have unique keys, as the next version or ``version_id``. Returns the written rows.

        Any ``extra_tables``, such as a log of processed inputs, are committed atomically with them.
        """
        version_id = self.history.next_number() if version_id is None else version_id
        with self.history.writing(version_id) as version:
            written_df, *_ = version.tables(
                rows=rows.withColumn("_version", F.expr(f"{version_id}L")),
                **extra_tables,
            )
            if len(live_paths := self._live_paths()) > self.max_upserts:
                version.table(
                    "full_copy",
                    self._merged(
                        [*live_paths, (version.location / "rows.parquet").path]
                    ),
                )
        return written_df.drop("_version")

    def _live_paths(self) -> list[str]:
        """Return the paths of the latest full snapshot and all subsequent deltas."""
        snapshot_ids = self.history.finished("full_copy.parquet")[-1:]
        delta_ids = [
            version_id
            for version_id in self.history.finished()
            if version_id > max(snapshot_ids, default=-1)
        ]
        entries = [(version_id, "full_copy") for version_id in snapshot_ids] + [
            (version_id, "rows") for version_id in delta_ids
        ]
        return [
            (self.history[version_id].location / f"{name}.parquet").path
            for version_id, name in entries
        ]

    def _merged(self, paths: list[str]) -> DataFrame:
        base_path, *delta_paths = paths
        base_df = self.history.folder.spark.read.parquet(base_path)
        if not delta_paths:
            return base_df
        changes_df = base_df.sparkSession.read.schema(base_df.schema).parquet(
            *delta_paths
        )
        candidates_df = base_df.join(changes_df, self.keys, "left_semi").unionByName(
            changes_df
        )
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.unionByName(
            latest_per_key(candidates_df, self.keys, self.recency)
        ).select(*base_df.columns)
