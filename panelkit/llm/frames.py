"""Small helpers the corpus operators share: Arrow batch loops and columns picked under fixed names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of text a Python task works on at a time; one longer text is a chunk of its own.
CHUNK_CHARS = 500_000
BATCH_BYTES = 4 << 20


def pick(df: DataFrame, **columns: str | Column) -> DataFrame:
    """``df`` reduced to the named columns, so that other columns can never clash with an operator's own."""
    return df.select(*[(F.col(f"`{c}`") if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, after: Callable[[], None] | None = None) -> DataFrame:
    """``df.mapInArrow(task, schema)`` in small batches, giving Arrow's free memory back after each task.

    Python workers live on for later tasks and stages, and would add up what each of them holds.
    ``after`` runs at a task's end, to empty caches of its own. The session's limit on the size of Arrow batches stays lowered to BATCH_BYTES: several copies
    of a batch exist at a time, on both sides, and texts are long.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        if after is not None:
            after()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def text_chunks(batch: pa.RecordBatch, column: str = "text", chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of consecutive slices of about ``chars`` characters; a null text reads as empty."""
    start, size, texts = 0, 0, []
    for i, t in enumerate(batch.column(column)):
        t = t.as_py() or ""
        if texts and size + len(t) > chars:
            yield start, texts
            start, size, texts = i, 0, []
        texts.append(t)
        size += len(t)
    if texts:
        yield start, texts


def map_chunks(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch, list[str]], dict], column: str = "text", after: Callable[[], None] | None = None) -> DataFrame:
    """Run ``work(rows, texts)`` over slices of bounded text size; it returns the columns of ``schema`` in order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, column):
                out = work(batch.slice(start, len(texts)), texts)
                yield pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in out.values()], names=[*out])

    return map_batches(df, task, schema, after)
