"""Packs documents into training sequences by minimum bin slack.

Documents are cut into pieces of at most ``capacity`` tokens. For one sequence
at a time, a subset-sum over the piece lengths still left, kept as a bitset,
finds the fullest combination that fits; it is then taken out. Only the number
of pieces of each length matters, so the plan is made from a histogram of at
most ``capacity`` rows, and a combination is used as often as the counts allow.
The plan's size depends on the capacity alone, not on the number of documents.

Spark then numbers the pieces of each length and looks up where each number goes.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.batches import rows_in_blocks, stored
from tripmart.llm.token_counts import tokenizer

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and cut what is longer than ``capacity``.

    Null and empty texts give one piece that holds the end token alone.
    """
    end = int(end_id).to_bytes(4, "little")

    def pieces(doc_id, text):
        ids = tokenizer(tokenizer_path).encode(text) + end
        for n, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at:at + 4 * capacity]
            yield doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: rows_in_blocks(batches, PIECES, pieces),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def fullest_combination(counts: dict[int, int], capacity: int) -> list[int]:
    """The largest length left, and those lengths that with it come closest to ``capacity``."""
    largest = max(counts)
    room, reachable, steps = capacity - largest, 1, []
    within = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length] - (length == largest), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reachable))
            reachable |= reachable << length * take & within
            left, take = left - take, take * 2
        if reachable >> room & 1:
            break
    total, combination = reachable.bit_length() - 1, [largest]
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            combination += [length] * take
            total -= length * take
    return combination


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row says: pieces numbered from ``first`` on (``copies`` of them) of this
    ``length`` go to sequences from ``sequence_id`` on, one each, at ``offset``.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        combination = fullest_combination(left, capacity)
        need = Counter(combination)
        copies = min(left[length] // n for length, n in need.items())
        offset = 0
        for length in combination:
            rows.append((length, used[length], sequence, offset))
            used[length] += copies
            offset += length
        for length, n in need.items():
            left[length] -= n * copies
            if not left[length]:
                del left[length]
        sequence += copies
    return pd.DataFrame(rows, columns=["length", "first", "sequence_id", "offset"]).sort_values(["length", "first"])


def number_within_length(pieces: DataFrame, most: int) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... within each length, without bringing a common length into one task.

    The pieces of a length are dealt over buckets by hash, numbered there, and
    moved on by what the buckets before hold. ``most`` is the largest count.
    """
    buckets = max(1, round(most ** 0.5 / 8))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = (dealt.groupBy("length", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count"))
              .select("length", "bucket", "before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("at", F.row_number().over(within) - 1).join(before, ["length", "bucket"])
            .withColumn("number", F.col("at") + F.col("before")).drop("at", "before", "bucket"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, its place there without gaps. Other columns of ``docs`` are not
    read. Repeated rows are packed each for itself; an empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, capacity, end_id))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    length, first, sequence_id, offset = (plan[c].to_numpy("int64") for c in plan.columns)
    key = length << 48 | first

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(key, lengths.to_numpy("int64") << 48 | numbers.to_numpy("int64"), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence_id[row] + numbers.to_numpy("int64") - first[row],
                             "offset": offset[row]})

    numbered = number_within_length(pieces, max(counts.values(), default=0))
    return (numbered.withColumn("place", place("length", "number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
