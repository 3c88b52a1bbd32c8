"""Versioned Parquet tables with incremental, restart-safe updates.

Each update has a version and writes only to that version's folder. Readers use only the folders
that Spark has committed, so an interrupted update is invisible and a retry overwrites just its own
folder. A manifest tracks the active folders so that updates avoid a full directory listing, which
is the fallback when the manifest is missing. A table supports one writer at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfstat.scaling.grouping import last_per_key
from shelfstat.sources import filesystem
from shelfstat.sources.tables import observe_row_count

_MAX_FOLDERS = 500
_MANIFEST_END_MARKER = "end"


class StoredTable:
    """A versioned table made up of the latest ``replace`` snapshot and every later ``append``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None

    def versions(self) -> list[int]:
        """Return the committed versions that are still in use, in ascending order."""
        return list(map(_parse_version, self._folders_in_use()))

    def next_version(self) -> int:
        """Return the version number for the next update."""
        return max(self.versions(), default=-1) + 1

    def append(self, df: DataFrame, version: int) -> int:
        """Append ``df`` as ``version`` and return the number of rows written."""
        return self._write(df, _format_folder_name(version, "changes"))

    def replace(self, df: DataFrame, version: int) -> int:
        """Write ``df`` as a full snapshot at ``version`` and return the number of rows written."""
        return self._write(df, _format_folder_name(version, "whole"))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._read(self._live_folders(version))

    def changes(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return self._read([_format_folder_name(version, "changes")])

    def superseded_paths(self) -> list[str]:
        """Return folders safe to expire: neither readers nor a last-update retry need them."""
        oldest_active = min(self._folders_in_use(), default="")
        folders = filesystem.finished_folders(self.spark, self.path)
        return [f"{self.path}/{name}" for name in folders if name < oldest_active]

    def _live_folders(self, version: int | None) -> list[str]:
        folders = self._folders_in_use()
        if folders and version is not None and version < _parse_version(folders[0]):
            folders = filesystem.finished_folders(self.spark, self.path)
        folders = [
            name
            for name in folders
            if version is None or _parse_version(name) <= version
        ]
        return _folders_since_snapshot(folders, folders)

    def _folders_in_use(self) -> list[str]:
        *folders, last_line = filesystem.read_text_file(
            self.spark, f"{self.path}/_in_use"
        ).split("\n")
        if last_line == _MANIFEST_END_MARKER:
            return folders
        return _folders_to_retain(filesystem.finished_folders(self.spark, self.path))

    def _note(self, folders: Iterable[str]) -> None:
        filesystem.write_text_file(
            self.spark,
            f"{self.path}/_in_use",
            "\n".join([*folders, _MANIFEST_END_MARKER]),
        )

    def _write(self, df: DataFrame, folder: str) -> int:
        other_folders = [name for name in self._folders_in_use() if name != folder]
        self._note(other_folders)
        observed_df, observation = observe_row_count(df)
        writer = observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{folder}", mode="overwrite")
        self._note(_folders_to_retain(sorted([*other_folders, folder])))
        self._schema = df.schema
        return observation.get["rows"]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in folders))


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the latest row for each non-null key.

    An upsert writes only its own rows, and readers select the latest row per key. The table is
    compacted only once the deltas reach the size of the base or there are too many of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 8,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, version: int) -> int:
        """Upsert ``df`` as ``version`` and return its row count. Its keys must be unique."""
        row_count = self.append(_with_version(df, version), version)
        if self._is_worth_compacting(self._live_folders(version)):
            self.replace(_with_version(self.read(version), version), version)
        return row_count

    def read(self, version: int | None = None) -> DataFrame:
        folders = self._live_folders(version)
        base_df = self._read(folders[:1])
        if len(folders) == 1:
            return base_df.drop("_version")
        delta_df = self._read(folders[1:])
        latest_df = (
            last_per_key(delta_df, self.keys, "_version")
            if len(folders) > 2
            else delta_df
        )
        unchanged_df = base_df.join(
            delta_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return latest_df.unionByName(unchanged_df).drop("_version")

    def changes(self, version: int) -> DataFrame:
        return super().changes(version).drop("_version")

    def _is_worth_compacting(self, folders: Sequence[str]) -> bool:
        if len(folders) <= self.compact_after:
            return False
        base_size, *delta_sizes = (
            filesystem.size_in_bytes(self.spark, f"{self.path}/{f}") for f in folders
        )
        return sum(delta_sizes) >= base_size or len(folders) > _MAX_FOLDERS


def _format_folder_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _folders_since_snapshot(folders: list[str], candidates: list[str]) -> list[str]:
    latest_snapshot = max(
        (name for name in candidates if name.endswith("whole")), default=""
    )
    return [name for name in folders if name >= latest_snapshot]


def _folders_to_retain(folders: list[str]) -> list[str]:
    """Return the folders for the current and previous versions, as the last may be retried."""
    earlier = [
        name for name in folders if _parse_version(name) < _parse_version(folders[-1])
    ]
    return _folders_since_snapshot(folders, earlier)


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("_version", lit(version).cast("bigint"))
