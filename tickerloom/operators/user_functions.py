"""Apply user-defined pandas functions to rows and groups.

Data is transferred in Arrow batches. Integers and booleans always use pandas' nullable dtypes, so
they stay exact in columns that contain nulls. Dates are passed as datetime64, and nulls as NA, NaN,
NaT or None, all of which convert back to null. The user function must be importable on the
executors, or be a lambda or a nested function.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.session import get_shuffle_partitions

# Pickle this module's helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_BYTES = 256 * 1024

_NULLABLE_TYPES = {
    pa.bool_(): pd.BooleanDtype(),
    pa.int8(): pd.Int8Dtype(),
    pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(),
    pa.int64(): pd.Int64Dtype(),
}

Batches = Iterator[pa.RecordBatch]

# User functions return a pandas DataFrame or a mapping of equal-length columns (cheaper to build).
Columns = pd.DataFrame | Mapping[str, np.ndarray | list]
FrameFunction = Callable[[pd.DataFrame], Columns]
StreamFunction = Callable[[Iterator[pd.DataFrame]], Iterable[Columns]]


@dataclass(frozen=True)
class Reducer:
    """An aggregate function that processes a group in chunks, so groups can be of any size.

    Attributes:
        summarize: Computes a partial aggregate, which may be any picklable value, from one chunk.
        merge: Combines two partial aggregates. Chunks arrive in no particular order.
        finish: Computes the result from the group's fully merged aggregate.
        returns: The result's SQL type.
    """

    summarize: Callable[[pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    returns: str = "double"


def make_batch_function(row_func: Callable[[Any], Mapping[str, Any]]) -> FrameFunction:
    """Adapt a function of one row (a named tuple) for ``apply_rows``. Vectorized code is faster."""
    # Without dtype=object, pandas would cast integer columns that contain None to float.
    return lambda pdf: pd.DataFrame(
        map(row_func, pdf.itertuples(index=False)), dtype=object
    )


def apply_rows(
    df: DataFrame, func: FrameFunction, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the fields of ``schema`` for every row, passing through the columns in ``keep``.

    ``func`` receives a batch of rows and must return one row per input row, in the same order.
    """
    output_schema = _build_output_schema(df, keep, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            result = func(_to_pandas(batch))
            if (row_count := _count_rows(result)) != batch.num_rows:
                raise ValueError(
                    f"a row function turned {batch.num_rows} rows into {row_count}"
                )
            yield _to_record_batch([batch[name] for name in keep], result, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def apply_groups(
    df: DataFrame, keys: Sequence[str], func: FrameFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group and return the group keys followed by the ``schema`` fields.

    Each group is passed as a single pandas DataFrame, so it must fit in memory, as a daily series
    does. For unbounded groups, use ``stream_groups`` or ``reduce_groups``.
    """

    def concat_and_apply(chunks: Iterator[pd.DataFrame]) -> Iterator[Columns]:
        first, *rest = chunks
        yield func(pd.concat([first, *rest], ignore_index=True) if rest else first)

    return stream_groups(df, keys, concat_and_apply, schema)


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: StreamFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Pass each group to ``func`` as an iterator of pandas DataFrames, sorted by ``order``.

    ``func`` incrementally yields rows matching ``schema``. Spark's sort spills to disk and only
    one chunk is in memory at a time, so groups can be of any size.
    """
    return _map_groups(_repartition_by_keys(df, keys), keys, func, schema, order)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], reducers: Mapping[str, Reducer]
) -> DataFrame:
    """Aggregate each group to one row, with one result column per named reducer.

    Rebalancing keeps small groups together and splits large ones across tasks. Each task computes
    partial aggregates, and only those are shuffled for the final merge. Without keys, all rows
    form a single group.
    """
    if not keys:
        return reduce_groups(df.withColumn("_all", F.lit(0)), ["_all"], reducers).drop(
            "_all"
        )

    def merge_partials(a: dict, b: dict) -> dict:
        return {
            name: reducer.merge(a[name], b[name]) for name, reducer in reducers.items()
        }

    def aggregate_partial(chunks: Iterator[pd.DataFrame]) -> Iterator[dict]:
        partials = (
            {name: reducer.summarize(chunk) for name, reducer in reducers.items()}
            for chunk in chunks
        )
        yield {"_summary": [cloudpickle.dumps(reduce(merge_partials, partials))]}

    def aggregate_final(chunks: Iterator[pd.DataFrame]) -> Iterator[dict]:
        partials = (
            cloudpickle.loads(pickled)
            for chunk in chunks
            for pickled in chunk["_summary"]
        )
        merged = reduce(merge_partials, partials)
        yield {
            name: [reducer.finish(merged[name])] for name, reducer in reducers.items()
        }

    result_schema = ", ".join(
        f"`{name}` {reducer.returns}" for name, reducer in reducers.items()
    )
    partial_df = _map_groups(
        df.hint("rebalance", *keys), keys, aggregate_partial, "_summary binary"
    )
    return _map_groups(
        _repartition_by_keys(partial_df, keys), keys, aggregate_final, result_schema
    )


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions by byte size, which is a
    # poor predictor of how long the Python code will run.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: StreamFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with the chunks of each group within each partition.

    Many small groups share one Arrow batch on both input and output, whereas ``applyInPandas``
    would transfer and convert every group separately.
    """
    output_schema = _build_output_schema(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Batches) -> Batches:
        keyed_chunks = (
            keyed_chunk
            for batch in batches
            for keyed_chunk in _split_at_key_changes(batch, keys)
        )
        for key, group in itertools.groupby(keyed_chunks, itemgetter(0)):
            for result in func(chunk for _, chunk in group):
                if row_count := _count_rows(result):
                    yield _to_record_batch(
                        [pa.repeat(x, row_count) for x in key.values],
                        result,
                        arrow_schema,
                    )

    return df.sortWithinPartitions(*keys, *order).mapInArrow(
        lambda batches: _coalesce_small_batches(process_batches(batches)), output_schema
    )


def _build_output_schema(
    df: DataFrame, leading_cols: Sequence[str], schema: str
) -> StructType:
    return StructType(
        [*(df.schema[name] for name in leading_cols), *StructType.fromDDL(schema)]
    )


def _count_rows(result: Columns) -> int:
    return max((len(result[name]) for name in result), default=0)


def _to_pandas(batch: pa.RecordBatch) -> pd.DataFrame:
    return batch.to_pandas(date_as_object=False, types_mapper=_NULLABLE_TYPES.get)


def _to_record_batch(
    leading_arrays: list[pa.Array], result: Columns, schema: pa.Schema
) -> pa.RecordBatch:
    result_arrays = [
        pa.array(result[column.name], column.type, from_pandas=True)
        for column in list(schema)[len(leading_arrays) :]
    ]
    return pa.record_batch([*leading_arrays, *result_arrays], schema=schema)


def _coalesce_small_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass
class _GroupKey:
    """A group key stored losslessly as Arrow scalars. Compared by ``text``, so NaN equals NaN."""

    text: str
    values: list[pa.Scalar] = field(compare=False)


def _split_at_key_changes(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[_GroupKey, pd.DataFrame]]:
    """Yield the key and rows of each run of consecutive equal keys in a batch."""
    key_codes = np.array(
        [pc.dictionary_encode(batch[key], "encode").indices for key in keys]
    )
    run_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
    pdf = _to_pandas(batch)
    for start, end in itertools.pairwise([*run_starts, batch.num_rows]):
        key_values = [batch[key][start] for key in keys]
        yield _GroupKey(repr(key_values), key_values), pdf.iloc[start:end].reset_index(
            drop=True
        )
