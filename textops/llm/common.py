"""Helpers shared by the corpus operators: stored intermediates and word counts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from textops.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return it read back.

    Later stages then start from files that every executor can read, so a lost
    executor costs only its own running tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids up to this number, at most 16 MB, are broadcast.
BROADCAST_IDS = 2_000_000


def restricted(rows: DataFrame, ids: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """``rows`` with (left_semi) or without (left_anti) the stored ids, which are broadcast when they are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, on, how).select(*rows.columns)


#: Characters of text that are judged at once.
SLICE = 1 << 20


def texts_of(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The texts of a batch, made into strings one at a time."""
    return (value.as_py() for value in batch["text"].cast(pa.string()))


def slices(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts with about ``SLICE`` characters each, and the place of their first text."""
    start, run, size = 0, [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= SLICE:
            yield start, run
            start, run, size = start + len(run), [], 0
    if run:
        yield start, run


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that go to a Python worker at once, unless the session names a number of its own.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in batches of ``BATCH_ROWS`` rows.

    Both the executor and the worker hold a batch several times over, and the
    executor keeps the buffers of its largest batches for good.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_ROWS))


def free_memory() -> None:
    """Return freed memory to the system.

    Python workers live on from task to task, and otherwise keep what their
    largest batch took while other stages need the executor's memory.
    """
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def kept_rows(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is to be kept, with all columns as they are.

    Rows pass through as Arrow data and are judged a slice at a time, so a
    task holds little more than one batch of rows.
    """
    use_small_batches(docs.sparkSession)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(texts_of(batch)):
                rows = batch.slice(at, len(texts)).filter(pa.array(keep(texts), pa.bool_()))
                if rows.num_rows:
                    yield rows
            free_memory()

    return docs.mapInArrow(kept, docs.schema)


def utf8(text: str) -> bytes:
    """UTF-8 bytes of a text; unpaired surrogates, which UTF-8 lacks, become question marks."""
    return text.encode("utf-8", "replace")


@F.pandas_udf(LongType())
def _count_words(text: pd.Series) -> pd.Series:
    return text.map(lambda t: len(utf8(t).split()) if t else 0).astype("int64")


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space, tab, newline, VT, FF and CR.

    ``bytes.split`` parts at exactly these six characters.  Null counts 0.
    """
    return _count_words(text.cast("string"))
