"""Choosing documents that read like a target text collection: importance resampling on hashed features.

A text's features are all runs of one to three words, each hashed to one of
10,000 buckets. A bucket gains weight where the target has it more often than
the corpus. A document's weight is the sum of its features' gains; adding Gumbel
noise to it and taking the highest scores draws without replacement, in
proportion to those weights.

Much text repeats by the line, so the corpus is cut at line feeds: each distinct
line is counted once and multiplied by how often it occurs, and the features
that reach across a line feed are added separately. When documents are weighed,
a task weighs each distinct line once.

Null and empty texts have no features and weight 0. Empty tables give empty
results; where the target is empty, all buckets are smoothed alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import Memo, stored, text_blocks

BUCKETS = 10_000
# Lower-cases A to Z and makes every ASCII character but letters and digits a space.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of all runs of one to three of ``words``."""
    following = [b" " + w for w in words]
    single = list(map(crc32, words))
    double = list(map(crc32, following[1:], single))
    triple = map(crc32, following[2:], double)
    return np.fromiter(chain(single, double, triple), np.int64) % BUCKETS


def _across_lines(lines: list[bytes]) -> list[int]:
    """Buckets of the runs that reach from one line into another."""
    found, before = [], []
    for line in lines:
        first = line.split(None, 2)[:2]
        if not first:
            continue
        for start in range(len(before)):
            for end in range(1, min(len(first), 3 - len(before) + start) + 1):
                found.append(crc32(b" ".join(before[start:] + first[:end])) % BUCKETS)
        before = (before + line.rsplit(None, 2)[-2:])[-2:]
    return found


def _lines(text: str | None) -> list[bytes]:
    return [line.translate(_WORDS) for line in (text or "").encode().split(b"\n")]


def _totals(batches: Iterator[pa.RecordBatch], add) -> Iterator[pa.RecordBatch]:
    """One count per bucket from everything a task reads."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in text_blocks(batches):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            add(counts, *row)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": counts})


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket's features occur in all texts of ``docs``."""
    def count_lines(batches):
        return _totals(batches, lambda counts, text, times: np.add.at(
            counts, _buckets(text.encode().translate(_WORDS).split()), times))

    def count_across(batches):
        return _totals(batches, lambda counts, text: np.add.at(
            counts, np.array(_across_lines(_lines(text)), np.int64), 1))

    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("n"))
    layout = "bucket bigint, n bigint"
    counted = lines.mapInArrow(count_lines, layout).union(
        docs.select("text").filter(F.contains("text", F.lit("\n"))).mapInArrow(count_across, layout))
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target has each bucket, smoothed by one."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weight_column(text: Column, gains: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of a text column."""
    def weigh_line(line: bytes) -> tuple[int, int, int]:
        words = line.split()
        found = _buckets(words)
        return len(words), len(found), int(gains[found].sum())

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = Memo(weigh_line)
        for texts in batches:
            rows = []
            for text in texts:
                lines = _lines(text)
                across = _across_lines(lines)
                words, features, weight = map(sum, zip(*map(seen.__getitem__, lines)))
                rows.append((words, features + len(across), weight + int(gains[across].sum()) if across else weight))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Repeatable noise in thousandths, from a digest of ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                     seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` likelier.

    Returns every row of ``docs`` as ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, 3 and so on by falling score, ties to the smaller
    ``doc_id``, and null for rows that were not drawn. Repeated rows count apart.
    """
    gains = bucket_gains(feature_counts(docs), feature_counts(target))
    scored = (docs.select("doc_id", weight_column(F.col("text"), gains).alias("w"))
              .select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + gumbel_noise(F.col("doc_id"), seed))
                      .alias("score"), (F.col("w.n_words") >= min_words).alias("eligible")))
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    # Rows lie sorted across partitions; the id holds the partition and the row's place in it.
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r["part"]: r for r in placed.groupBy(part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible")).collect()}
    drawn = percent * sum(r["eligible"] for r in sizes.values()) // 100
    before = [0]
    for i in range(max(sizes, default=0)):
        before.append(before[-1] + (sizes[i]["n"] if i in sizes else 0))
    rank = F.get(F.lit(before).cast("array<bigint>"), part.cast("int")) + within + 1
    return placed.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
