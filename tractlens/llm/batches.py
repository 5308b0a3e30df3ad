"""Arrow batches in and out of per-partition functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

#: Text bytes that a task works on at once; one longer text is a batch alone.
BATCH_BYTES = 16 << 20

LAST_ID = 2**63 - 1


def document_id() -> Column:
    """``doc_id``; documents without one count as one that comes last."""
    return F.coalesce("doc_id", F.lit(LAST_ID))


def in_slices(batches: Iterator[pa.RecordBatch], column: str,
              limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each."""
    for batch in batches:
        size = batch.column(column).nbytes
        rows = max(1, int(batch.num_rows * limit / max(size, limit)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict], added: str,
                keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """Add columns that ``work`` computes from each batch of rows.

    ``added`` is their schema as DDL.  ``keep`` names the columns of ``df``
    that the result has (all by default); one that is named like an added
    column is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in new.names and (keep is None or f.name in keep)]
    schema = StructType(kept + new.fields)
    types = to_arrow_schema(new)

    def run(batches):
        for batch in in_slices(batches, column):
            got = work(batch)
            arrays = [batch.column(f.name) for f in kept]
            arrays += [pa.array(got[f.name], f.type) for f in types]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def utf8(array: pa.Array) -> list[bytes]:
    """The texts as bytes; a null text is empty."""
    return array.cast(pa.binary()).fill_null(b"").to_pylist()
