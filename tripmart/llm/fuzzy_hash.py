"""Context-triggered piecewise hashing: fingerprints of texts that stay alike when the texts do.

A rolling hash over seven bytes cuts a text into chunks wherever it hits a value
that comes up once in ``block`` bytes. Each chunk gives one character of the
signature, so an edit changes only the characters around it. The block size
follows the length of the text; a fingerprint holds the signatures for it and
for twice that size, and two fingerprints are compared by edit distance at a
size they share.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import stored

SIGNATURE = 64  # Characters that a signature has at most; its last one stands for all that follows.
SMALLEST_BLOCK = 3
WINDOW = 7
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def fuzzy_hash(text: str | None) -> str:
    """``block:signature:signature at twice the block``; empty and null texts give ``3::``."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    block = SMALLEST_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    if not len(data):
        return f"{block}::"
    values = _byte_values()[data]
    rolling = np.zeros(len(data), np.uint64)
    for back in range(min(WINDOW, len(data)) - 1, -1, -1):
        rolling *= _FACTOR
        rolling[back:] += values[:len(data) - back]
    rolling ^= rolling >> np.uint64(32)
    rolling *= _FACTOR
    triggers = (rolling >> np.uint64(33)).astype(np.int64)
    return ":".join([str(block), _signature(rolling, triggers, block), _signature(rolling, triggers, 2 * block)])


def _signature(rolling: np.ndarray, triggers: np.ndarray, block: int) -> str:
    starts = np.flatnonzero(triggers % block == block - 1) + 1
    starts = np.concatenate([[0], starts[starts < len(rolling)]])[:SIGNATURE]
    chunks = np.add.reduceat(rolling, starts)
    return _CHARACTERS[(chunks >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fuzzy_hash_column(text: Column) -> Column:
    """Fingerprints of a text column."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(fuzzy_hash, texts)), dtype="object")

    return fingerprint(text)


def likeness(one: Column, other: Column) -> Column:
    """From 0 (unlike, or no block size shared) to 1 (equal) for two columns of fingerprints."""
    def part(fingerprint, i):
        return F.split_part(fingerprint, F.lit(":"), F.lit(i))

    def alike(a, b):
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    block, other_block = (part(f, 1).cast("bigint") for f in (one, other))
    return (F.when(one == other, 1.0)
            .when(block == other_block, F.greatest(alike(part(one, 2), part(other, 2)), alike(part(one, 3), part(other, 3))))
            .when(block == 2 * other_block, alike(part(one, 2), part(other, 3)))
            .when(other_block == 2 * block, alike(part(one, 3), part(other, 2)))
            .otherwise(0.0))


def edited_with_next(docs: DataFrame) -> DataFrame:
    """How well fingerprints stand an edit: each text against itself with its end replaced, and against the next text.

    The last third of a text's characters is replaced by as many from the start
    of the next document, in descending order of ``doc_id`` (after the last: the
    first), or by all that it has. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. Null texts count as empty; rows that share a ``doc_id``
    follow each other in order of a hash of their text.

    Spark sorts the documents over many partitions; it samples the sort columns to
    choose the borders, so these hold no text. A partition's last document
    waits for the first one of the next partition, which is joined to it later.
    """
    order = [F.col("doc_id").desc(), F.col("text_hash").desc()]
    ranged = (docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("text_hash", F.xxhash64("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order, "text"))
    rows = stored(ranged.mapInArrow(_edit_partition, ", ".join(f"{f.name} {_SQL_TYPES[f.type]}" for f in _EDITED)))

    first = rows.filter("first_text is not null").select("part", "first_text", F.col("fingerprint").alias("first_print"))
    parts = sorted(r["part"] for r in first.select("part").collect())
    following = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "own int, part int")
    splice = F.pandas_udf(lambda texts, nexts: pd.Series(list(map(_splice, texts, nexts)), dtype="object"), "string")
    waiting = (rows.filter("last_text is not null").withColumnRenamed("part", "own")
               .join(following, "own").join(first.withColumnRenamed("first_text", "next_text"), "part")
               .withColumn("edited", splice("last_text", "next_text")))
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    done = rows.filter("last_text is null").select(columns).union(waiting.select(
        "doc_id", "n_chars", F.sha2("edited", 256), "fingerprint", fuzzy_hash_column(F.col("edited")), "first_print"))
    return done.select(*columns[:-1], likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


_EDITED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("next_fingerprint", pa.string()), ("part", pa.int32()), ("first_text", pa.string()),
                     ("last_text", pa.string())])
_SQL_TYPES = {pa.int64(): "bigint", pa.int32(): "int", pa.string(): "string"}


def _splice(text: str, following: str) -> str:
    replaced = len(text) // 3
    return text[:len(text) - replaced] + following[:replaced]


def _edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it; the first and last rows carry their texts."""
    part, before, first_text, out = TaskContext.get().partitionId(), None, None, []
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            fingerprint = fuzzy_hash(text)
            if before:
                edited = _splice(before[1], text)
                out.append((before[0], len(before[1]), hashlib.sha256(edited.encode()).hexdigest(), before[2],
                            fuzzy_hash(edited), fingerprint, part, first_text, None))
                first_text = None
            else:
                first_text = text
            before = doc_id, text, fingerprint
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _EDITED)], schema=_EDITED)
            out = []
    if before:
        row = before[0], len(before[1]), None, before[2], None, None, part, first_text, before[1]
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _EDITED)], schema=_EDITED)
