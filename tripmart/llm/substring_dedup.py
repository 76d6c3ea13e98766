"""Removes passages that repeat earlier text, by relative Lempel-Ziv parsing.

A document is factored against all earlier text: documents with a smaller
``doc_id``, and what stands further up in the same one. A factor is a stretch of
words together with its source, the document and word where the same words stand
earlier. It grows by up to ``min_words`` words at a time while the text follows that source;
where it stops, the next factor begins. Every window of ``min_words`` words is checked, also one
that straddles two sources, so factors cover exactly the words of windows that start earlier.

The reference is indexed by blocks. A block is the run of windows that pick the
same five-word anchor (the one with the lowest hash among a window's), so equal
passages get equal blocks wherever they stand. Only blocks whose anchor occurs
more than once can hold a factor; the earliest start of their windows is looked
up, and text that shares no anchor is never compared. Copies of a whole text
are one factor and leave the index to their first document.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import stored, text_blocks

ANCHOR_WORDS = 5
_FACTOR, _OTHER_FACTOR = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_PLACE = np.uint64((1 << 20) - 1)  # The low bits of an anchor's hash give way to its place, so that equals differ.
_SLICE = 1 << 20
LOOKUP_PARTS = 1024
WINDOW = "high bigint not null, low bigint not null, doc_id bigint not null, at int not null"


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, and a random number for each byte value."""
    inverse = pow(_FACTOR, -1, 1 << 64)
    return (np.cumprod(np.full(n, _FACTOR, np.uint64)), np.cumprod(np.full(n + 1, inverse, np.uint64)),
            np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64))


class Words:
    """Words of a block of texts, cut at U+0020 and U+0009 to U+000D alone.

    ``hashes`` has a hash per word, ``starts`` and ``ends`` its bytes in
    ``data``, and text ``i`` has the words from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        rows = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        self.data = b"\n".join(rows)
        self.text_starts = np.cumsum([0, *(len(r) + 1 for r in rows)])
        data = np.frombuffer(self.data, np.uint8)
        blank = (data == 32) | (data >= 9) & (data <= 13)
        edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        data, hashes, at = np.frombuffer(self.data, np.uint8), np.empty(len(self.starts), np.uint64), 0
        while at < len(self.starts):  # Slices end with a word, so that very long texts need few powers.
            to = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + _SLICE, side="right")))
            low, high = self.starts[at], self.ends[to - 1]
            power, inverse, values = _powers(max(_SLICE, 1 << int(high - low).bit_length()))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(values[data[low:high]] * power[:high - low])])
            starts, ends = self.starts[at:to] - low, self.ends[at:to] - low
            hashes[at:to] = (sums[ends] - sums[starts]) * inverse[starts]
            at = to
        return hashes ^ hashes >> np.uint64(31)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Repeat a value per text for each of its words."""
        return np.repeat(values, np.diff(self.first))


def run_hashes(hashes: np.ndarray, words: int, factor: int) -> np.ndarray:
    """Hash of every run of ``words`` words, put together from runs of 1, 2, 4, ... words."""
    runs, have, block, size = None, 0, hashes, 1
    n = max(0, len(hashes) - words + 1)
    while have < words:
        power = np.uint64(pow(factor, size, 1 << 64))
        if words & size:
            runs = block[:n] if runs is None else runs * power + block[have:have + n]
            have += size
        block, size = block[:-size] * power + block[size:], size * 2
    return (runs ^ runs >> np.uint64(29)) * np.uint64(_FACTOR)


def window_anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all anchors, starts of all windows, and the anchor that each window picks.

    That is the one with the lowest hash, the first of equals.
    """
    anchor_words = min(ANCHOR_WORDS, min_words)
    anchors = run_hashes(words.hashes, anchor_words, _FACTOR)
    places = np.arange(len(anchors), dtype=np.uint64)
    lowest, size = anchors & ~_PLACE | places & _PLACE, 1
    width = min_words - anchor_words + 1
    while size < width:
        step = min(size, width - size)
        lowest, size = np.minimum(lowest[:-step], lowest[step:]), size + step
    text_ends = words.per_text(words.first[1:])
    windows = np.flatnonzero(np.arange(len(text_ends)) + min_words <= text_ends)
    first = windows.astype(np.uint64)
    return anchors, windows, (first + ((lowest[windows] - first) & _PLACE)).astype(np.int64)


def anchor_rows(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Each anchor that a text's windows pick, once per text, with a hash of the text.

    An anchor that a text has more than once gets a row with -1 besides, as if another text had it.
    """
    words = Words(block.column("text"))
    anchors, _, picked = window_anchors(words, min_words)
    picked = picked[np.flatnonzero(np.diff(picked, prepend=-1))]
    text = words.per_text(np.arange(block.num_rows))[picked]
    found = anchors[picked].view(np.int64)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    again = (np.diff(found, prepend=0) == 0) & (np.diff(text, prepend=-1) == 0)
    thrice = again & np.append(again[1:], False)
    hashes = np.array([xxhash.xxh64_intdigest(words.data[a:b - 1]) >> 1
                       for a, b in zip(words.text_starts.tolist(), words.text_starts[1:].tolist())], np.int64)
    text_hash = np.where(again, -1, hashes[text])
    doc_id = block.column("doc_id").to_numpy(zero_copy_only=False)
    return pa.RecordBatch.from_arrays([pa.array(c[~thrice]) for c in (found, doc_id[text], text_hash)],
                                      ["anchor", "doc_id", "text_hash"])


def _shared_windows(words: Words, block: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Starts of the windows whose anchor occurs elsewhere too, in texts that are no copies."""
    anchors, windows, picked = window_anchors(words, min_words)
    shared = block.column("shared").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    copy = words.per_text(block.column("original").is_valid().to_numpy(zero_copy_only=False))
    return windows[np.isin(anchors[picked], shared) & ~copy[windows]]


def _located(words: Words, block: pa.RecordBatch, starts: np.ndarray, min_words: int) -> pa.RecordBatch:
    """Two hashes, document and place of the windows that start at ``starts``."""
    high, low = (run_hashes(words.hashes, min_words, f)[starts].view(np.int64) for f in (_FACTOR, _OTHER_FACTOR))
    doc_id = words.per_text(pc.fill_null(block.column("doc_id"), 0).to_numpy(zero_copy_only=False))[starts]
    at = (starts - words.per_text(words.first[:-1])[starts]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (high, low, doc_id, at)], ["high", "low", "doc_id", "at"])


def window_rows(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Each window that may occur elsewhere."""
    words = Words(block.column("text"))
    return _located(words, block, _shared_windows(words, block, min_words), min_words)


def lookup_rows(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """The windows whose sources make up the factors.

    Known windows are those that may occur elsewhere and are not ``new`` here. Of each run of them, every
    ``min_words``-th and the last together cover all words of the run.
    """
    words = Words(block.column("text"))
    starts = _shared_windows(words, block, min_words)
    new = block.column("new")
    counts = pc.fill_null(pc.list_value_length(new), 0).to_numpy(zero_copy_only=False)
    first_here = np.repeat(words.first[:-1], counts) + new.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    known = starts[~np.isin(starts, first_here)]
    text = words.per_text(np.arange(block.num_rows))[known]
    opens = (np.diff(known, prepend=-2) > 1) | (np.diff(text, prepend=-1) > 0)
    place_in_run = known - np.maximum.accumulate(np.where(opens, known, 0))
    return _located(words, block, known[(place_in_run % min_words == 0) | np.append(opens[1:], True)], min_words)


def factors_of(matches: list[tuple[int, int, int]], min_words: int) -> list[dict]:
    """Parse a text, given places (``at``, source document, source word) where ``min_words`` words equal their source."""
    factors, end = [], 0
    for at, source_doc, source_word in sorted(set(matches)):
        first, last = max(at, end), factors[-1] if factors else None
        source_word += first - at
        if (last and first == end and last["source_doc"] == source_doc
                and last["source_word"] + last["n_words"] == source_word):
            last["n_words"] += at + min_words - first
        elif at + min_words > first:
            factors.append({"first_word": first, "n_words": at + min_words - first, "source_doc": source_doc,
                            "source_word": source_word})
        end = at + min_words
    return factors


def parsed_rows(block: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Factor each text by the sources found, and leave the factors out."""
    words = Words(block.column("text"))
    matches, hashes = block.column("matches").to_pylist(), None
    out = []
    for i, (a, b, original) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(),
                                             block.column("original").to_pylist())):
        factors = []
        if original is not None and b - a >= min_words:
            factors = [{"first_word": 0, "n_words": b - a, "source_doc": original, "source_word": 0}]
        elif matches[i]:
            # Other rows may share the doc_id, so a match counts only where its words stand.
            hashes = run_hashes(words.hashes, min_words, _FACTOR).view(np.int64) if hashes is None else hashes
            factors = factors_of([(m["at"], m["source"]["doc_id"], m["source"]["at"]) for m in matches[i]
                                  if a + m["at"] + min_words <= b and hashes[a + m["at"]] == m["high"]], min_words)
        at, end, kept = int(words.text_starts[i]), int(words.text_starts[i + 1]) - 1, []
        for factor in factors:
            first = a + factor["first_word"]
            after = first + factor["n_words"]
            kept.append(words.data[at:max(at, int(words.starts[first]))])
            at = int(words.starts[after]) if after < b else end
        kept.append(words.data[at:end])
        out.append((b - a, sum(f["n_words"] for f in factors), factors, b"".join(kept).decode()))
    factor = pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("source_doc", pa.int64()),
                        ("source_word", pa.int32())])
    kinds = (pa.int64(), pa.int64(), pa.list_(factor), pa.string())
    return pa.RecordBatch.from_arrays([block.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                      ["doc_id", "n_words", "n_removed", "factors", "kept_text"])


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Take out of ``docs`` (``doc_id``, ``text``) every passage of ``min_words`` words or more that starts earlier.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``factors`` and ``kept_text``, in which the white space around kept words is left
    as it was. A factor has its ``first_word`` and ``n_words`` in the document, and the
    ``source_doc`` and ``source_word`` where the same words start earlier. Windows are judged on
    the text as given, not on what is left of it. A null text has no words and
    gives empty ``kept_text``. ``doc_id`` should be unique: rows that share one
    are the same document, so exact repeats of a row all get the same result.
    A row without a ``doc_id`` has no place in the order: it keeps its text, and no other text is compared with it.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    identified = docs.filter("doc_id is not null")

    def mapped(df, rows, schema):
        return df.mapInArrow(lambda batches: (rows(block, min_words) for block in text_blocks(batches)), schema)

    digest = identified.select("doc_id", F.md5("text").alias("digest"))
    first = digest.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digest.join(first, "digest").filter("first < doc_id").select(
        "doc_id", F.struct("digest", "first").alias("copy"))

    anchors = mapped(identified, anchor_rows, "anchor bigint, doc_id bigint, text_hash bigint")
    repeated = (anchors.groupBy("anchor").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
                .filter("low < high").select("anchor"))
    shared = anchors.filter("text_hash >= 0").join(repeated, "anchor").select("doc_id", "anchor")
    marks = stored(copies.withColumn("anchor", F.lit(None).cast("bigint"))
                   .unionByName(shared.withColumn("copy", F.lit(None).cast("struct<digest: string, first: bigint>")))
                   .groupBy("doc_id").agg(F.max("copy").alias("copy"), F.collect_set("anchor").alias("shared")))

    # All three uses below read the same shuffled texts. Windows are declared not null: else the join with their
    # sources would add a filter of its own to one use, and Spark would compute and shuffle them twice.
    original = F.when(F.col("copy.digest") == F.md5("text"), F.col("copy.first"))
    marked = docs.join(marks, "doc_id", "left").select("doc_id", "text", original.alias("original"), "shared")
    earliest = (mapped(marked, window_rows, WINDOW).groupBy("high", "low")
                .agg(F.min(F.struct("doc_id", "at")).alias("source")))
    new = earliest.groupBy("source.doc_id").agg(F.collect_list("source.at").alias("new"))

    # A passage that very many documents share is looked up once for each of LOOKUP_PARTS parts of them. Asking for
    # the first of each part's places keeps all columns in use, so that both uses share the shuffled lookups.
    key = ["high", "low", "part"]
    lookups = (mapped(marked.join(new, "doc_id", "left"), lookup_rows, WINDOW)
               .withColumn("part", F.xxhash64("doc_id").bitwiseAND(LOOKUP_PARTS - 1)).repartition(*key))
    asked = lookups.groupBy(key).agg(F.min(F.struct("doc_id", "at")).alias("first"))
    sources = asked.join(earliest, ["high", "low"]).filter("source < first").select(*key, "source")
    matches = (lookups.join(sources, key).groupBy("doc_id")
               .agg(F.collect_list(F.struct("at", "high", "source")).alias("matches")))
    return mapped(marked.join(matches, "doc_id", "left").select("doc_id", "text", "original", "matches"), parsed_rows,
                  "doc_id bigint, n_words bigint, n_removed bigint, factors array<struct<first_word: int, n_words: int, "
                  "source_doc: bigint, source_word: int>>, kept_text string")


def without_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with each text cut down to what no earlier document says; all rows and columns stay."""
    kept = remove_repeated_passages(docs, min_words).filter("n_removed > 0").select("doc_id", "kept_text").distinct()
    text = F.coalesce("_kept.kept_text", "_docs.text")
    return docs.alias("_docs").join(kept.alias("_kept"), F.col("_docs.doc_id") == F.col("_kept.doc_id"), "left").select(
        *[text.alias("text") if c == "text" else F.length(text).cast("bigint").alias(c) if c == "n_chars"
          else F.col(f"_docs.`{c}`") for c in docs.columns])
