"""Helpers for running Python functions on Arrow batches sized by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from loadcurve.llm.arrays import sizes_to_offsets

# A batch's per-word arrays use roughly 30 times as much memory as its text.
BATCH_BYTES = 2 * 2**20

Columns = Mapping[str, Any]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow array of consecutive lists with the given ``sizes``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            sizes += column.nbytes // max(1, batch.num_rows)
    return sizes


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that reaches or exceeds ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = sizes_to_offsets(_estimate_row_bytes(batch))
        start = 0
        while start < batch.num_rows:
            stop = min(
                batch.num_rows,
                np.searchsorted(offsets, offsets[start] + remaining_bytes),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of ``df``. It must return columns matching ``schema``."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            yield from pa.table(func(batch), output_schema).to_batches()

    return df.mapInArrow(apply, schema)


def map_texts(func: Callable[[pa.Array], Any], return_type: str) -> Column:
    """Apply ``func`` to batches of ``text``. It must return one ``return_type`` value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        chunks = [pa.array(func(batch["text"]), arrow_type) for batch in batches]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return apply(col("text").cast("string"))
