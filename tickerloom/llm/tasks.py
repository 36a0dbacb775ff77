"""Run NumPy and Arrow code inside Spark tasks, on record batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tickerloom
from tickerloom.functions.sql import quoted
from tickerloom.llm.columns import non_conflicting_names
from tickerloom.schema import to_ddl
from tickerloom.session import new_scratch_path
from tickerloom.sources.folder import HadoopFolder

Batches = Iterator[pa.RecordBatch]

# Processing a slice can use up to about 30 times its size in memory.
_SLICE_BYTES = 2**21
_ARCHIVE_NAME = "tickerloom-tasks.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = HadoopFolder(spark, new_scratch_path(spark, "code"))
            folder.create(_ARCHIVE_NAME, _zip_package())
            spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
            _shipped_contexts.add(spark.sparkContext)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices of at most 2 MiB. A row above the limit gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > _SLICE_BYTES:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def map_slices(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting its input with :func:`slice_batches`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(slice_batches(batches)), schema)


def map_column(
    df: DataFrame,
    input_expr: str,
    func: Callable[[pa.Array], Sequence],
    output_columns: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Return each row's ``keep`` columns and the output columns computed by ``func``.

    ``output_columns`` maps column names to SQL types. ``func`` receives a slice of the values of
    ``input_expr`` and returns one array per output column.
    """
    keep_columns = non_conflicting_names(keep, output_columns)
    input_df = df.selectExpr(
        *(f"{quoted(name)} AS kept_{index}" for index, name in enumerate(keep_columns)),
        f"{input_expr} AS value",
    )
    output_fields = StructType.fromDDL(to_ddl(output_columns)).fields
    schema = StructType([*input_df.schema.fields[:-1], *output_fields])
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def add_output_columns(batches: Batches) -> Batches:
        for batch in batches:
            arrays = map(pa.array, func(batch["value"]), arrow_types)
            yield pa.record_batch([*batch.columns[:-1], *arrays], names=schema.names)

    return map_slices(input_df, add_output_columns, schema).toDF(
        *keep_columns, *output_columns
    )


def _zip_package() -> bytes:
    package_dir = Path(tickerloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
