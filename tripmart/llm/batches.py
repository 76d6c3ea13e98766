"""Helpers for code that runs inside tasks over Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripmart.session import shared_dir


class Memo(dict):
    """Values computed once per distinct key; emptied when keys and values fill ``max_bytes``.

    The limit bounds a worker's memory and never changes a result: a forgotten
    key is computed again. A key that would fill a hundredth alone is not kept.
    """

    def __init__(self, compute: Callable, max_bytes: int = 100_000_000):
        super().__init__()
        self.compute, self.max_bytes, self.held = compute, max_bytes, 0

    def __missing__(self, key):
        value = self.compute(key)
        size = getsizeof(key) + getsizeof(value) + 100
        if 100 * size > self.max_bytes:
            return value
        if self.held + size > self.max_bytes:
            self.clear()
            self.held = 0
        self.held += size
        self[key] = value
        return value


def rows_in_blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema, row: Callable[..., Iterator[tuple]],
                   block_rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Call ``row`` with the values of every input row and yield what it returns in bounded batches."""
    out: list[tuple] = []
    for batch in batches:
        for i in range(batch.num_rows):
            out.extend(row(*(column[i].as_py() for column in batch.columns)))
            if len(out) >= block_rows:
                yield _record_batch(out, schema)
                out = []
    if out:
        yield _record_batch(out, schema)


def text_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into runs of rows with about ``max_bytes`` of text; no text is cut."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths.astype(np.int64)) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def stored(df: DataFrame) -> DataFrame:
    """Compute once and keep in the shared checkpoint folder, so that lost executors cost nothing already done."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def let_workers_import(spark: SparkSession) -> None:
    """Add this library's folder to the workers' import path, for sessions started from another folder.

    Where the library is installed on the executors or sent to them, this changes nothing.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
