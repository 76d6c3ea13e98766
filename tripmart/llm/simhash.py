"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set. Documents link when their fingerprints differ in few bits.

Fingerprints are cut into ``max_bits + 3`` blocks of bits. Two within ``max_bits``
of each other agree in three blocks at least, so fingerprints are dealt out by every
choice of three blocks and only those that share one meet. For four bits these are 35 keys of about
27 bits: chance rarely brings unlike fingerprints together, however many there are. Those that
meet are compared exactly, tile against
tile, by exclusive-or and bit counts; pairs of tiles whose population counts
differ by more than ``max_bits`` are skipped. A key that very many
fingerprints share is split into parts that meet two at a time.

Equal fingerprints are compared once. What is passed on are links that connect
the same documents as all links would, at most one fewer than the fingerprints
compared, so large groups of copies don't multiply.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import stored
from tripmart.llm.components import connected_components

# Lower-cases A to Z. ``bytes.split`` then cuts at U+0020 and U+0009 to U+000D.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
TILE = 256
PART = 2048


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """Fingerprint of a text; a text without words, or null, has fingerprint 0.

    A text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    set_bits, n = np.zeros(64, np.int64), len(words) - last
    for at in range(0, n, 65_536):
        spans = zip(starts[at:min(at + 65_536, n)].tolist(), ends[last + at:].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def simhash_column(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprints as ``bigint``; the highest bit is the sign."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).astype(np.int64))

    return fingerprint(text)


def linking_pairs(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints: pairs that connect whatever all links within ``max_bits`` connect."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    sorted_prints = prints[order]
    ones = np.bitwise_count(sorted_prints).astype(np.int16)
    linked = np.zeros(len(prints), bool)
    for i in range(0, len(prints), TILE):
        here = sorted_prints[i:i + TILE]
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(prints)) - 1] > max_bits:
                break
            close = np.bitwise_count(here[:, None] ^ sorted_prints[None, j:j + TILE]) <= max_bits
            if i == j:
                np.fill_diagonal(close, False)
            linked[i:i + TILE] |= close.any(axis=1)
            linked[j:j + TILE] |= close.any(axis=0)
    pairs, rest = [], np.flatnonzero(linked)
    while len(rest):
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            found = np.zeros(len(rest), bool)
            for at in range(0, len(reached), TILE):
                left = np.flatnonzero(~found)
                close = np.bitwise_count(sorted_prints[reached[at:at + TILE], None]
                                         ^ sorted_prints[None, rest[left]]) <= max_bits
                new = close.any(axis=0)
                parents = reached[at:at + TILE][close[:, new].argmax(axis=0)]
                pairs += zip(order[parents].tolist(), order[rest[left[new]]].tolist())
                found[left[new]] = True
            reached, rest = rest[found], rest[~found]
    return pairs


def block_masks(max_bits: int) -> list[int]:
    """Masks, as signed 64-bit integers, of every three of ``max_bits + 3`` blocks."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b | c for a, b, c in combinations(single, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between different fingerprints of ``prints``, as ``a`` and ``b``."""
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in block_masks(max_bits)])
    dealt = prints.select("fingerprint", F.posexplode(keys).alias("block", "value"))
    shared = (dealt.groupBy("block", "value").count().filter("count > 1")
              .select("block", "value", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    groups = (dealt.join(shared, ["block", "value"]).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("block", "value", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
              .agg(F.collect_list("fingerprint").alias("prints")).filter(F.size("prints") > 1))

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def compare(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": g[a], "b": g[b]} for a, b in linking_pairs(g.astype(np.uint64), max_bits)]
                          for g in groups])

    return groups.select(F.inline(compare("prints"))).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id``, ``row_hash`` and ``fingerprint``; and for each fingerprint the ``first`` row of its group.

    The first row has the smallest ``doc_id``, and of several with that the smallest hash; null ids come last.
    """
    prints = stored(docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("doc_id", "text").alias("row_hash"),
                                simhash_column(F.col("text"), shingle_words).alias("fingerprint")))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")))
    component = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(component, distinct["fingerprint"] == component["item"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    return prints, linked.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group near-duplicate documents.

    Returns ``doc_id``, ``fingerprint`` (``bigint``) and ``component_id``, the
    smallest ``doc_id`` that links lead to, which may be the document itself.
    Every row of ``docs`` gives a row, repeated ones too; an empty table gives none. Texts without words
    and null texts share fingerprint 0 and link like any others. A group whose ids are all null has a null id.
    """
    prints, groups = _grouped(docs, shingle_words, max_bits)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, with the smallest ``doc_id``.

    That holds for repeated rows, for rows that share a ``doc_id`` and for rows without one, too.
    """
    _, groups = _grouped(docs, shingle_words, max_bits)
    firsts = groups.select(F.coalesce("first.doc_id", F.lit(0)).alias("_id"), F.col("first.row_hash").alias("_hash")).distinct()
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
                              "_hash": F.xxhash64("doc_id", "text")})
    return keyed.join(firsts, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).select(docs.columns)
