"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.sources.workspace import new_work_folder

CHUNK_CHARS = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read
    back: later steps neither repeat its Python work nor depend on the
    executors that produced it."""
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches holding about ``limit`` characters of ``column``
    each (one longer text forms its own slice), with the texts; null is ''.

    Vectorised code works on a whole slice at once, so its memory follows
    this limit and the longest text, not the number of rows in a batch."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def record_batch(columns: dict[str, Sequence | pa.Array], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """A record batch of the named columns with the given types."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, types[name]) for name, c in columns.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def split(values: np.ndarray, bounds: np.ndarray, kind: str) -> list[bytes]:
    """The stretches of ``values`` between one bound and the next, each as the bytes of its numbers."""
    data, size = values.astype(kind).tobytes(), np.dtype(kind).itemsize
    cuts = (bounds * size).tolist()
    return [data[x:y] for x, y in zip(cuts, cuts[1:])]
