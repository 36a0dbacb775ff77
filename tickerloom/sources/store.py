"""Persistent Parquet tables with atomic commits.

Spark writes every change to a new folder. A versioned JSON commit file then lists the folders
that make up the table, together with the progress of the jobs that write to it. Readers use the
latest version, so they never see a partial write, and nothing is overwritten or deleted.
Each table supports a single writer at a time, plus a concurrent compaction.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schema import Table, to_ddl
from tickerloom.sources.folder import HadoopFolder

_COMMITS_DIR = "_commits"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*")


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)


def _commit_file_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010d}.json"


class StoredTable:
    """A versioned table in a :class:`Store`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self._known = _Commit()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._latest().version

    @property
    def columns(self) -> dict[str, str]:
        return dict(self._latest().columns)

    @property
    def folders(self) -> list[str]:
        """The Parquet folders in the current snapshot."""
        return list(self._latest().folders)

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata committed by jobs, such as a stream's last batch ID."""
        return dict(self._latest().progress)

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self._folder.uri}.")

    def read(self, **optional_columns: str) -> DataFrame:
        """Read the current snapshot. Optional columns (``name=type``) are null where missing."""
        self.require()
        commit = self._latest()
        schema = to_ddl(commit.columns | optional_columns)
        return self.spark.read.schema(schema).parquet(*commit.folders)

    def create(self, columns: Mapping[str, str]) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.commit([], columns)

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet data in place. It is never copied or modified."""
        columns = dict(self.spark.read.parquet(parquet_path).dtypes)
        self.commit([HadoopFolder(self.spark, parquet_path).uri], columns)

    def append(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append ``df`` in one commit and return a DataFrame over the written files."""
        folder = self.write(df)
        self.commit([folder], dict(df.dtypes), progress)
        return self.spark.read.schema(df.schema).parquet(folder)

    def replace(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version = self.version
        self.commit([self.write(df)], dict(df.dtypes), progress, replacing=version)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new folder, which is invisible to readers until committed."""
        folder = f"{self._folder.uri}/{uuid.uuid4().hex}"
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        return folder

    def commit(
        self,
        folders: Sequence[str],
        columns: Mapping[str, str],
        progress: Mapping[str, Any] | None = None,
        *,
        replacing: int | None = None,
    ) -> None:
        """Atomically commit written folders together with their progress metadata.

        The folders are appended to the table, or overwrite the version given by ``replacing``.
        To prevent lost updates, an overwrite fails if another job has committed since then.
        """
        latest = self._latest()
        if replacing not in (None, latest.version):
            raise FileExistsError(
                f"{self._folder.uri} has changed since version {replacing}."
            )
        base = latest if replacing is None else _Commit()
        conflicts = [
            col
            for col, dtype in columns.items()
            if base.columns.get(col, dtype) != dtype
        ]
        if conflicts:
            raise TypeError(
                f"{self._folder.uri} stores {conflicts} with other types; migrate it."
            )
        self._publish(
            _Commit(
                version=latest.version + 1,
                columns={**base.columns, **columns},
                folders=list(dict.fromkeys([*base.folders, *folders])),
                progress={**latest.progress, **(progress or {})},
            )
        )

    def substitute(
        self,
        folders: Sequence[str],
        new_folders: Sequence[str],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace ``folders`` with ``new_folders`` in one commit, preserving concurrent appends."""
        latest, removed = self._latest(), set(folders)
        if not removed.issubset(latest.folders):
            raise FileExistsError(f"{self._folder.uri} has changed since it was read.")
        self._publish(
            replace(
                latest,
                version=latest.version + 1,
                folders=[
                    *new_folders,
                    *(path for path in latest.folders if path not in removed),
                ],
                progress={**latest.progress, **(progress or {})},
            )
        )

    def _publish(self, commit: _Commit) -> None:
        self._folder.create_text(
            _commit_file_path(commit.version), json.dumps(asdict(commit), indent=1)
        )
        self._known = commit

    def _latest(self) -> _Commit:
        if self._folder.has(_commit_file_path(self._known.version + 1)):
            latest_file = max(
                name
                for name in self._folder.names(_COMMITS_DIR)
                if name.endswith(".json")
            )
            self._known = _Commit(
                **json.loads(self._folder.read_text(f"{_COMMITS_DIR}/{latest_file}"))
            )
        return self._known


class Store:
    """A folder of tables, looked up by name or table definition: ``store[PRICES].read()``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, StoredTable] = {}

    def __getitem__(self, table: Table | str) -> StoredTable:
        name = table if isinstance(table, str) else table.name
        if name not in self._tables:
            self._tables[name] = StoredTable(self.spark, f"{self.root}/{name}")
        return self._tables[name]

    def table_names(self) -> list[str]:
        """List the store's table names, excluding private tables with a leading underscore."""
        names = HadoopFolder(self.spark, self.root).names()
        return [
            name
            for name in names
            if _TABLE_NAME_PATTERN.fullmatch(name) and self[name].exists
        ]
