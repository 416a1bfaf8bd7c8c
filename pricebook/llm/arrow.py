"""Running Arrow-batch functions over a table while keeping its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 24 << 20


def slices(batch: pa.RecordBatch, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about `most_bytes`, so long texts do not pile up in a worker."""
    parts = max(1, -(-batch.nbytes // most_bytes))
    step = max(1, -(-batch.num_rows // parts))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def append_columns(df: DataFrame, fields: list[T.StructField],
                   compute: Callable[[pa.RecordBatch], list[pa.Array]], drop: tuple[str, ...] = (),
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append the columns that `compute` returns for each Arrow batch of df.

    Columns of df with the name of a new column (in any letter case) are
    replaced; those in `drop` are read but not returned.
    """
    gone = {f.name.lower() for f in fields} | {c.lower() for c in drop}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]
    out_names = names + [f.name for f in fields]

    def run(batches):
        for batch in batches:
            for part in slices(batch, slice_bytes):
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + compute(part), names=out_names)

    return df.mapInArrow(run, T.StructType(kept + fields))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def text_only(df: DataFrame, *more: str) -> DataFrame:
    """doc_id, text and the named columns: what the scan has to read."""
    return df.select("doc_id", F.col("text").cast("string").alias("text"), *more)
