"""Arrow UDF helpers that run NumPy code over text columns in chunks of bounded size."""

from __future__ import annotations

import contextvars
import functools
import io
import itertools
import typing
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.functions.columns import ColumnOrName, as_column
from tickerloom.scratch import scratch_folder
from tickerloom.sources.files import Folder

# Target chunk size, exceeded by at most one text. Intermediate arrays are about 50 times larger
# than the input text, so chunking bounds worker memory and keeps the arrays in the CPU cache.
CHUNK_BYTES = 128 * 1024

Values = pa.Array | list


def map_texts(
    text: ColumnOrName,
    func: Callable[[list[str]], Values],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column, producing a column of SQL type ``return_type``.

    ``func`` must return one value per text. Texts are never split across chunks. Nulls are passed
    as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type) for chunk in pieces(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return map_arrays(process_batch, return_type, as_column(text).cast("string"))


def stream_texts(
    text: ColumnOrName,
    func: Callable[[list[str]], Values],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Like ``map_texts``, but stream results chunk by chunk, for outputs as large as the input.

    Each such column needs its own Python worker, whereas ``map_texts`` columns can share one.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(
        batches: typing.Iterator[pa.Array],
    ) -> typing.Iterator[pa.Array]:
        for texts in batches:
            for chunk in pieces(texts, chunk_bytes):
                yield pa.array(func(chunk), arrow_type)
            _release_memory()

    ship_library()
    return F.arrow_udf(process_batches, DataType.fromDDL(return_type))(
        as_column(text).cast("string")
    )


def map_arrays(
    func: Callable[..., Values], return_type: str, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` as a UDF of SQL type ``return_type``, passing one Arrow array per column."""
    ship_library()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays):
        result = pa.array(func(*arrays), arrow_type)
        _release_memory()
        return result

    return F.arrow_udf(process_batch, spark_type)(*columns)


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Yield the decoded texts in order, in chunks of about ``chunk_bytes``."""
    raw = texts.cast(pa.large_binary())
    sizes = pc.binary_length(raw).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    for start, end in itertools.pairwise([*chunk_starts, len(raw)]):
        yield [
            (text or b"").decode(errors="replace")
            for text in raw[start:end].to_pylist()
        ]


def _release_memory() -> None:
    """Release unused Arrow pool memory so that reused workers don't carry it between operators."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ship_library() -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    _ship_library_once(SparkSession.active().sparkContext)


@functools.cache
def _ship_library_once(sc: SparkContext) -> None:
    package_name = __package__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, module in _iter_module_files(
            resources.files(package_name), package_name
        ):
            zip_file.writestr(name, module.read_bytes())
    # Executors that start later also fetch the archive, so it must outlive any caller's scratch scope.
    spark = SparkSession.active()
    folder = Folder(spark, contextvars.Context().run(scratch_folder, spark, "code"))
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.publish(name, archive.getvalue())
    sc.addPyFile(f"{folder.path}/{name}")


def _iter_module_files(
    folder: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
