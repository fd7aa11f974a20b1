"""Outputs that stay readable after an interrupted write. Each supports one writer at a time.

A *result* is overwritten in full and stored as a plain folder that any reader can open. A *saved
table* holds state that jobs append to, and is stored as numbered versions, each a standard Spark
output folder::

    raw/0000000001-full-<token>/     full snapshot
    raw/0000000002-part-<token>/     appended rows

A write is committed only once Spark has written its ``_SUCCESS`` marker. Data written by earlier
runs is never deleted.
"""

import logging
import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from locusflow.sources.raw_csv import read_raw_csv, write_raw_csv
from locusflow.storage.filesystem import (
    exists,
    list_committed_folders,
    move,
    remove_temp_folder,
)
from locusflow.storage.scratch import scratch_path

_log = logging.getLogger(__name__)

_VERSION_FOLDER_PATTERN = re.compile(r"(?P<version>\d+)-(?P<kind>full|part)-\w+")
_RETAINED_VERSIONS = 3


def _require_success_marker(spark: SparkSession, folder: str) -> None:
    if not exists(spark, f"{folder}/_SUCCESS"):
        raise RuntimeError("outputs need a committer that writes _SUCCESS markers")


class Result:
    """A Parquet folder that is replaced on each rerun.

    New rows are written to a staging folder and swapped in with two renames. The old folder moves
    to ``_superseded`` under the same parent. If a run is interrupted between the renames, the next
    access completes the swap.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        parent, _, name = path.rpartition("/")
        self._pending = f"{parent}/_pending/{name}"
        self._superseded = f"{parent}/_superseded/{name}"

    def is_complete(self) -> bool:
        """Return whether a committed result exists, first completing any interrupted swap."""
        if not exists(self.spark, self.path):
            for token in list_committed_folders(self.spark, self._pending):
                if exists(self.spark, f"{self._superseded}/{token}"):
                    move(self.spark, f"{self._pending}/{token}", self.path)
        return exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the result. The DataFrame is valid until the result is replaced."""
        if not self.is_complete():
            raise FileNotFoundError(f"no complete copy of a table in {self.path}")
        return self._load()

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the result with ``rows``, and return them read back from storage."""
        token = uuid4().hex[:12]
        self._store(rows, f"{self._pending}/{token}")
        _require_success_marker(self.spark, f"{self._pending}/{token}")
        self._swap(token)
        _log.info("saved %s", self.path)
        return self._load(like=rows)

    def build_once(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the result, first creating it with ``build_fn()`` if it is not committed."""
        return self._load() if self.is_complete() else self.replace(build_fn())

    def _swap(self, token: str) -> None:
        if self.is_complete() or exists(self.spark, self.path):
            move(self.spark, self.path, f"{self._superseded}/{token}")
        move(self.spark, f"{self._pending}/{token}", self.path)

    def _store(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _load(self, like: DataFrame | None = None) -> DataFrame:
        reader = (
            self.spark.read if like is None else self.spark.read.schema(like.schema)
        )
        return reader.parquet(self.path)


class SavedRawCsv(Result):
    """The eight-column raw table, saved as CSV files with headers."""

    def _store(self, rows: DataFrame, folder: str) -> None:
        write_raw_csv(rows, folder)

    def _load(self, like: DataFrame | None = None) -> DataFrame:
        return read_raw_csv(self.spark, self.path)


class SavedTable:
    """A versioned Parquet table with atomic overwrite and append.

    For idempotent writes, such as a stream replaying a micro-batch, pass an explicit ``version``;
    the write is skipped if that version is already committed.

    The folder is listed once, so an instance sees a snapshot from that time plus its own writes.
    It deletes its own writes once none of the last three versions needs them. A table with
    ``partition_by`` columns requires a ``schema``, since an empty one has no files to infer it from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = list(partition_by)
        self._folders: dict[int, str] = {}
        self._replacements: set[int] = set()
        self._own: set[int] = set()
        for name in list_committed_folders(spark, path):
            self._note(name)
        if exists(spark, f"{path}/_SUCCESS"):
            raise FileExistsError(f"{path} holds another job's result")

    def versions(self) -> list[int]:
        """Return the retained versions, oldest first, or an empty list if there is no table yet."""
        return sorted(self._folders)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self._folders, default=0)

    def read(self) -> DataFrame:
        """Read the current snapshot. The next two writes do not affect the returned DataFrame."""
        if not self._folders:
            raise FileNotFoundError(f"no complete copy of a table in {self.path}")
        base_version = self._first_needed_by(self.version())
        return self._load(
            [version for version in self.versions() if version >= base_version]
        )

    def written_in(self, version: int) -> DataFrame:
        """Read only the rows written in ``version``."""
        return self._load([version])

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, and return them read back from storage."""
        return self._commit(version or self.version() + 1, "full", rows)

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``rows`` to the table, and return them read back from storage."""
        return self._commit(version or self.version() + 1, "part", rows)

    def build_once(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it with ``build_fn()`` if no version is committed."""
        return self.read() if self.versions() else self.replace(build_fn())

    def _note(self, name: str) -> None:
        if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
            self._folders.setdefault(int(match["version"]), f"{self.path}/{name}")
            if match["kind"] == "full":
                self._replacements.add(int(match["version"]))

    def _first_needed_by(self, version: int) -> int:
        return max((v for v in self._replacements if v <= version), default=0)

    def _commit(self, version: int, kind: str, rows: DataFrame) -> DataFrame:
        if version not in self._folders:
            name = f"{version:010d}-{kind}-{uuid4().hex[:12]}"
            rows.write.partitionBy(self._partition_by).parquet(f"{self.path}/{name}")
            _require_success_marker(self.spark, f"{self.path}/{name}")
            self._note(name)
            self._own.add(version)
            _log.info("saved %s/%s", self.path, name)
            min_retained_version = self._first_needed_by(
                self.versions()[-_RETAINED_VERSIONS:][0]
            )
            for expired_version in [v for v in self._own if v < min_retained_version]:
                remove_temp_folder(self.spark, self._folders.pop(expired_version))
                self._own.remove(expired_version)
        return self._load([version], like=rows)

    def _load(
        self, versions: Sequence[int], like: DataFrame | None = None
    ) -> DataFrame:
        schema = self._schema or (like.schema if like is not None else None)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        # Each version folder is a separate base path for partition discovery.
        folders = (self._folders[version] for version in versions)
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)


class Outputs:
    """A job's output folder, with one subfolder per result or saved table.

    Without a path, outputs go to scratch space and are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or scratch_path(spark, "outputs")

    def folder(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.path}/{name}"

    def table(self, name: str) -> SavedTable:
        """Return the named saved table, which need not exist yet."""
        return SavedTable(self.spark, self.folder(name))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named result with ``rows``, and return them read back from storage."""
        return Result(self.spark, self.folder(name)).replace(rows)

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet output, whether it is a result or a saved table."""
        result = Result(self.spark, self.folder(name))
        return result.read() if result.is_complete() else self.table(name).read()
