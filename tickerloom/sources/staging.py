"""Source and sink for a staging folder of named CSV files.

Delivered files are stored at the top level or in one subfolder per run, such as ``2026-03-01``.
Collected files are stored in ``_collected`` and become visible only once committed to ``_log``.

Loaders route by file name, count empty files, and handle a different header in every statement
file. Spark's writers cannot set file names, and its readers skip empty and hidden files and
collect the full listing on the driver. This module instead keeps the listing in a DataFrame that
Spark filters and partitions, and tasks stream file contents through Arrow's file systems.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import lru_cache
from itertools import batched, chain, count, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.functions.dates import date_literal, parse_date
from tickerloom.session import run_concurrently, materialize
from tickerloom.sources.folder import HadoopFolder
from tickerloom.sources.store import Store

# Dataset key columns. One vendor response is staged per key.
DATASET = ("subfolder", "ticker", "dataset")
# Layout of the collected files that archive all line items. These files are never loaded.
ITEMS = "items"

_LOG, _COLLECTED = "_log", "_collected"
# Hadoop's auxiliary files: markers, checksums and incomplete copies.
_HADOOP_FILES = r"(^|/)(_SUCCESS\z|_temporary/|\.[^/]*\.crc\z)|\._COPYING_\z"

# File names come from tickers. These characters could allow path traversal, break Hadoop paths
# or hide the file, so they are percent-encoded on disk. The log keeps the original name.
_UNSAFE_IN_NAME = re.compile(r"^[._]|[/\\:%\x00-\x1f]")
_MAX_NAME_BYTES = 255
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Opening a file costs about as much as parsing this many bytes. Each counts as one work unit.
_UNIT_BYTES = 8 * 2**10
_UNITS_PER_TASK = 2**14
_NAMES_PER_BATCH = 4096
_BYTES_PER_BATCH = 2**23
_OPEN_FILES = 16

# Byte range of an entry: ``size`` bytes from ``offset``, with the file's header prepended. A null
# offset means the whole file.
_LOCATION = ("size", "offset", "header_size")


class StagingFolder:
    """A folder of CSV files. Files outside a dated subfolder use ``run_date`` (default: today)."""

    def __init__(self, spark: SparkSession, path: str, run_date: date | None = None):
        self._spark = spark
        self._run_date = run_date or date.today()
        self._folder = HadoopFolder(spark, path)
        scheme, rest = self._folder.uri.split(":", 1)
        self.uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        self.log = Store(spark, f"{self._folder.uri}/{_LOG}")
        self._file_log = self.log["files"]

    def files(self, run_filter: str = "true") -> DataFrame:
        """Return the files from :meth:`listing` with their contents."""
        return self.read(materialize(self.listing(run_filter), "staging-listing"))

    def listing(self, run_filter: str = "true") -> DataFrame:
        """List the files to load, skipping dated runs that fail the ``run_filter`` predicate."""
        if not self._folder.has("."):
            raise FileNotFoundError(
                f"There is no staging folder at {self._folder.uri}."
            )
        root_df = self._spark.sql(
            "SELECT '' AS path, false AS is_file, bigint(NULL) AS size, date(NULL) AS run_date"
        )
        top_level_df = (
            self._opened(root_df, recursive=False)
            .selectExpr("* EXCEPT (run_date)", f"{parse_date('path')} AS run_date")
            .where(
                f"path NOT IN ('{_LOG}', '{_COLLECTED}') AND (run_date IS NULL OR {run_filter})"
            )
            .repartition(self._spark.sparkContext.defaultParallelism)
        )
        delivered_df = (
            self._opened(top_level_df, recursive=True)
            .where(f"path NOT RLIKE r'{_HADOOP_FILES}'")
            .selectExpr(
                f"coalesce(run_date, {date_literal(self._run_date)}) AS run_date",
                "substring_index(path, '/', -1) AS file_name",
                "0L AS part",
                "path",
                "size",
                "bigint(NULL) AS offset",
                "0L AS header_size",
            )
        )
        if not self._file_log.exists:
            return delivered_df
        loadable_df = self.collected().where(f"layout <> '{ITEMS}' AND {run_filter}")
        return delivered_df.unionByName(loadable_df.select(delivered_df.columns))

    def collected(self) -> DataFrame:
        """Return the log entries from the last collection of each dataset's latest response."""
        entries = self._file_log.read()
        if self._file_log.version == 1:
            return entries
        order_by = "ORDER BY run_date DESC, fetch_id DESC, collection_no DESC"
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(DATASET)} {order_by}) AS age"
        return entries.selectExpr("*", rank_expr).where("age = 1").drop("age")

    def read(self, entries: DataFrame) -> DataFrame:
        """Add ``file_id`` and ``body`` columns to listing or log entries.

        The result is sorted by run date, file name and part. Only file metadata is shuffled.
        """
        uri = self.uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            @lru_cache(_OPEN_FILES)
            def open_file(path: str, header_size: int) -> tuple[pa.NativeFile, bytes]:
                file = fs.open_input_file(f"{root}/{path}")
                return file, file.read(header_size)

            def read_body(
                path: str, size: int, offset: int | None, header_size: int
            ) -> bytes:
                if offset is None:
                    with fs.open_input_file(f"{root}/{path}") as file:
                        return file.read()
                file, header = open_file(path, header_size)
                return header + file.read_at(size, offset)

            for batch in batches:
                files = batch.filter(pc.equal(batch["unit"], 0))
                batch_ids = np.cumsum(files["size"].to_numpy()) // _BYTES_PER_BATCH
                starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
                for start, end in pairwise([*starts, len(files)]):
                    locations = (
                        files[start:end][col].to_pylist()
                        for col in ("path", *_LOCATION)
                    )
                    bodies = pa.array(map(read_body, *locations), pa.binary())
                    yield files[start:end].append_column("body", bodies)

        # Range partitioning balances row counts, so weight each file with one row per work unit.
        units = entries.selectExpr(
            "*", f"explode(sequence(0, size div {_UNIT_BYTES})) AS unit"
        )
        num_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            units.count() // _UNITS_PER_TASK,
        )
        sort_columns = ("run_date", "file_name", "part", "path")
        return (
            units.repartitionByRange(num_tasks, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .mapInArrow(read_partition, units.selectExpr("*", "X'' AS body").schema)
            .selectExpr(
                "xxhash64(path, part) AS file_id",
                "* EXCEPT (unit, body)",
                "string(body) AS body",
            )
        )

    def write(
        self,
        feeds: Sequence[DataFrame],
        headers: Mapping[str, str],
        *,
        bundled: bool = False,
    ) -> None:
        """Write the feeds' sorted lines to CSV files concurrently and log them in one commit.

        Each row has a text ``line`` and a ``date``. The other columns identify its file and are
        logged. They include ``subfolder``, ``file_name`` and ``layout``, a key of ``headers``.

        Each task attempt writes to a new folder, so nothing is overwritten or renamed. A file that
        spans several tasks has a part, with its own header, in each task's folder. The log has an
        entry for every few megabytes of a part, which bounds readers' memory use.

        If ``bundled``, the parts that a task writes for one subfolder and layout share a single
        file and header, named after the layout. The log still lists each part under its own name.
        """
        collection_no = self._file_log.version + 1
        entries = [
            self._written(lines, headers, collection_no, bundled) for lines in feeds
        ]
        folders = run_concurrently(self._spark, self._file_log.write, entries)
        self._file_log.commit(folders, dict(entries[0].dtypes))

    def _written(
        self,
        lines: DataFrame,
        headers: Mapping[str, str],
        collection_no: int,
        bundled: bool,
    ) -> DataFrame:
        """Return log entries for ``lines``. Evaluating them writes the files as a side effect."""
        uri = self.uri
        key_columns = lines.drop("line", "date").columns
        schema = lines.selectExpr(
            *key_columns,
            "'' AS path",
            *(f"0L AS {col}" for col in ("part", *_LOCATION, "data_rows")),
            "date AS first_date",
            "date AS last_date",
        ).schema
        arrow_schema = to_arrow_schema(schema)
        encoded_headers = {
            layout: header.encode() for layout, header in headers.items()
        }

        def split_by_file(
            batch: pa.RecordBatch,
        ) -> tuple[dict[str, pa.Array], list[bytes]]:
            """Group consecutive lines by file and return each chunk's log metadata and bytes."""
            key_changes = [
                pc.not_equal(batch[col][1:], batch[col][:-1]) for col in key_columns
            ]
            bounds = np.flatnonzero(
                np.concatenate([[1], np.any(key_changes, axis=0), [1]])
            )
            chunks = pc.binary_join(pa.ListArray.from_arrays(bounds, batch["line"]), "")
            starts = bounds[:-1]
            days = batch["date"].cast(pa.int32()).to_numpy()
            entries = {col: batch[col].take(starts) for col in key_columns} | {
                "data_rows": pa.array(np.diff(bounds)),
                "first_date": pa.array(np.minimum.reduceat(days, starts)).cast(
                    pa.date32()
                ),
                "last_date": pa.array(np.maximum.reduceat(days, starts)).cast(
                    pa.date32()
                ),
            }
            return entries, chunks.cast(pa.binary()).to_pylist()

        def sanitize_name(file_name: str) -> str:
            name = _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", file_name)
            if len(name.encode()) > _MAX_NAME_BYTES:
                return f"{hashlib.sha256(name.encode()).hexdigest()}.csv"
            return name

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            partition_id = TaskContext.get().partitionId()
            attempt_id = (
                f"{collection_no:05d}-{partition_id:05d}-{uuid.uuid4().hex[:12]}"
            )
            created_dirs = set()
            # Lines are sorted by file, so each layout has one file open at a time.
            writers: dict[str, tuple[str, pa.NativeFile, Iterator[int]]] = {}

            def append(
                chunk: bytes, subfolder: str, file_name: str, layout: str
            ) -> tuple:
                folder = "/".join(filter(None, [_COLLECTED, subfolder, attempt_id]))
                if folder not in created_dirs:
                    fs.create_dir(f"{root}/{folder}")
                    created_dirs.add(folder)
                path = f"{folder}/{f'{layout}.csv' if bundled else sanitize_name(file_name)}"
                if layout in writers and writers[layout][0] != path:
                    writers.pop(layout)[1].close()
                if layout not in writers:
                    stream = fs.open_output_stream(f"{root}/{path}", compression=None)
                    writers[layout] = path, stream, count(partition_id * 2**32)
                    stream.write(encoded_headers[layout])
                _, stream, part_ids = writers[layout]
                offset = stream.tell()
                stream.write(chunk)
                return (
                    path,
                    next(part_ids),
                    len(chunk),
                    offset,
                    len(encoded_headers[layout]),
                )

            try:
                for entries, chunks in map(split_by_file, filter(len, batches)):
                    targets = (
                        entries[c].to_pylist()
                        for c in ("subfolder", "file_name", "layout")
                    )
                    locations = zip(
                        ("path", "part", *_LOCATION),
                        zip(*map(append, chunks, *targets)),
                    )
                    yield pa.RecordBatch.from_pydict(
                        entries | dict(locations), arrow_schema
                    )
            finally:
                for _, stream, _ in writers.values():
                    stream.close()

        log_df = lines.mapInArrow(write_partition, schema)
        return log_df.selectExpr("*", f"{collection_no} AS collection_no")

    def _opened(self, entries: DataFrame, *, recursive: bool) -> DataFrame:
        """Expand each folder in ``entries`` into its children, streaming the listing in batches.

        Each folder is listed by a single task, and each local file's size needs a separate stat
        call. Unknown sizes are therefore deferred to the parallel ``recursive`` pass.
        """
        uri = self.uri

        def list_dir(
            fs: FileSystem, folder: str
        ) -> Iterator[tuple[str, bool, int | None]]:
            # Arrow loads a whole listing into memory, so use the lazy os.scandir for local paths.
            if isinstance(fs, LocalFileSystem):
                return (
                    (e.name, not e.is_dir(), e.stat().st_size if recursive else None)
                    for e in os.scandir(folder)
                )
            file_infos = fs.get_file_info(FileSelector(folder))
            return ((e.base_name, e.is_file, e.size or 0) for e in file_infos)

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            def walk(folder: dict) -> Iterator[dict]:
                for name, is_file, size in list_dir(fs, f"{root}/{folder['path']}"):
                    path = f"{folder['path']}/{name}".lstrip("/")
                    entry = folder | {"path": path, "is_file": is_file, "size": size}
                    yield from walk(entry) if recursive and not is_file else [entry]

            def fill_missing_sizes(files: pa.RecordBatch) -> pa.RecordBatch:
                sizes = [
                    os.path.getsize(f"{root}/{path}") if size is None else size
                    for path, size in zip(
                        files["path"].to_pylist(), files["size"].to_pylist()
                    )
                ]
                size_index = files.schema.get_field_index("size")
                return files.set_column(size_index, "size", pa.array(sizes, pa.int64()))

            for batch in batches:
                yield fill_missing_sizes(batch.filter(batch["is_file"]))
                folders = batch.filter(pc.invert(batch["is_file"])).to_pylist()
                for children in batched(
                    chain.from_iterable(map(walk, folders)), _NAMES_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(children, batch.schema)

        return entries.mapInArrow(list_partition, entries.schema)
