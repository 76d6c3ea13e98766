"""Short codes for vectors: product quantisation with codebooks refined over cover trees.

Components are scaled to integers and vectors cut into equal parts. Each part
position has a codebook; a part is written as the number of its nearest entry.
Codebooks are refined by Lloyd's method: assign all parts, move each entry to the mean of its parts.

Assigning is done on cover trees, one per part position and block of vectors,
built once and kept in the shared folder. A tree's nodes are ranges of one list of points, so running sums
over that list give any subtree's sum. When the nearest entry to a node's centre
beats the next one by more than twice the node's radius, the triangle inequality
gives the whole subtree to it; only the other nodes are opened, down to exact comparison of single points.

Arithmetic is exact: components are held within 4096 either way before scaling, and all sums are whole numbers.
Vectors that are null, empty or hold null or non-finite components are dropped, and
so are vectors of another length than the first by ``vec_id``. An empty table gives an empty result.
Repeated rows give repeated rows. With fewer vectors than entries, codebooks are shorter.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import stored

SCALE = 256
LIMIT = 1 << 20  # scaled components lie within this either way
CENTRES = 256  # most leaves of one tree; further points hang under the nearest
BLOCK_VALUES = 1 << 20  # most components in one block


class CoverTree:
    """Points in a list whose ranges are the subtrees.

    Centres are taken farthest first. Once no point lies farther than a radius from its nearest
    centre, the centres so far form the level of that radius: they cover all points and lie
    farther apart than it. Radii halve from level to level. Each centre hangs under the one that
    was nearest to it when the level above was complete.
    """

    def __init__(self, points: np.ndarray):
        data = np.ascontiguousarray(points.T, np.float64)

        def away(centre: np.ndarray) -> np.ndarray:
            return sum((row - x) ** 2 for row, x in zip(data, centre))

        centres, nearest, gap = [0], np.zeros(len(points), np.int64), away(points[0])
        levels, radius = [nearest.copy()], np.sqrt(gap.max())
        while len(centres) < CENTRES and gap[far := int(gap.argmax())] > 0:
            if gap[far] <= (radius / 2) ** 2:
                levels.append(nearest.copy())
                radius = np.sqrt(gap[far])
            distance = away(points[far])
            closer = np.flatnonzero(distance < gap)
            gap[closer], nearest[closer] = distance[closer], len(centres)
            centres.append(far)
        centres, paths = np.array(centres), [nearest]
        for level in reversed(levels):
            paths.append(level[centres[paths[-1]]])
        self.order = np.lexsort(paths)
        self.points = points[self.order]
        self.levels, parents = [], np.zeros(len(points), np.int64)
        for path in reversed(paths):
            path = path[self.order]
            first = np.append(True, path[1:] != path[:-1])
            start = np.flatnonzero(first)
            middle = points[centres[path[start]]]
            lengths = np.diff(np.append(start, len(points)))
            reach = ((self.points - np.repeat(middle, lengths, axis=0)) ** 2).sum(axis=1)
            self.levels.append((start, lengths, parents[start], middle, np.sqrt(np.maximum.reduceat(reach, start))))
            parents = np.cumsum(first) - 1

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per point, in the tree's order, its nearest entry (ties: the first); per entry the count and sum of its points."""
        size = (entries ** 2).sum(axis=1)
        codes, counts = np.full(len(self.points), -1), np.zeros(len(entries), np.int64)
        sums = np.zeros(entries.shape, np.int64)
        running = np.concatenate([np.zeros((1, entries.shape[1]), np.int64), self.points.cumsum(axis=0)])
        opened = np.array([True])
        for start, lengths, parents, middle, radius in self.levels:
            at = np.flatnonzero(opened[parents])
            distance = np.sqrt(((middle[at, None] - entries) ** 2).sum(axis=2))
            best = distance.argmin(axis=1)
            two = np.partition(distance, 1, axis=1) if len(entries) > 1 else np.array([[0, np.inf]])
            whole = two[:, 1] - two[:, 0] > 2 * radius[at] + 1e-3
            given, best = at[whole], best[whole]
            ends = start[given] + lengths[given]
            np.add.at(sums, best, running[ends] - running[start[given]])
            np.add.at(counts, best, lengths[given])
            chosen = np.full(len(start), -1)
            chosen[given] = best
            codes = np.maximum(codes, np.repeat(chosen, lengths))
            opened = np.zeros(len(start), bool)
            opened[at[~whole]] = True
        rest = np.flatnonzero(codes < 0)
        codes[rest] = (size - 2 * (self.points[rest].astype(np.float64) @ entries.T)).argmin(axis=1)
        np.add.at(counts, codes[rest], 1)
        np.add.at(sums, codes[rest], self.points[rest])
        return codes, counts, sums


def _parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Scaled whole-number components, by row, part and position within the part."""
    scaled = np.floor(SCALE * np.clip(vectors.astype(np.float64), -LIMIT / SCALE, LIMIT / SCALE)).astype(np.int64)
    return scaled.reshape(len(vectors), parts, -1)


def usable_vectors(table: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """Rows whose vector can be coded, with ``embedding`` as doubles, and the vectors' length."""
    values = F.col("embedding").cast("array<double>")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = table.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string").alias("label"), values.alias("embedding")).filter(
        finite & (F.size("embedding") > 0))
    first = kept.orderBy("vec_id", "embedding").select(F.size("embedding").alias("n")).first()
    length = first["n"] if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components do not cut into {parts} equal parts")
    return kept.filter(F.size("embedding") == length), length


def build_trees(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """Blocks of vectors with their ids, labels and one cover tree per part position."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_VALUES // length)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                block = batch.slice(at, rows)
                points = _parts(block["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length), parts)
                trees = [CoverTree(points[:, i]) for i in range(parts)]
                ids, labels = (pa.ListArray.from_arrays([0, len(points)], block[name]) for name in ("vec_id", "label"))
                yield pa.RecordBatch.from_pydict({"ids": ids, "labels": labels, "trees": [pickle.dumps(trees)]})

    return stored(vectors.mapInArrow(build, "ids array<bigint>, labels array<string>, trees binary"))


def refine(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round of Lloyd's method; entries that no part is nearest to stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [(np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)) for book in codebooks]
        for batch in batches:
            for packed in batch["trees"]:
                for tree, book, (counts, sums) in zip(pickle.loads(packed.as_py()), codebooks, totals):
                    _, n, s = tree.assign(book)
                    counts += n
                    sums += s
        rows = [(part, entry, int(n), s.tolist()) for part, (counts, sums) in enumerate(totals)
                for entry, (n, s) in enumerate(zip(counts, sums)) if n]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(("part", "entry", "n", "sums"), map(list, zip(*rows)))))

    width = codebooks[0].shape[1]
    found = trees.select("trees").mapInArrow(add_up, "part bigint, entry bigint, n bigint, sums array<bigint>")
    moved = [book.copy() for book in codebooks]
    for row in found.groupBy("part", "entry").agg(  # one row per entry of each codebook
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums")).collect():
        moved[row["part"]][row["entry"]] = [s // row["n"] for s in row["sums"]]
    return moved


def write_codes(trees: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distance to the coded vector."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, packed in zip(*batch.columns):
                codes = np.empty((len(ids), len(codebooks)), np.uint8)
                error = np.zeros(len(ids), np.int64)
                for part, (tree, book) in enumerate(zip(pickle.loads(packed.as_py()), codebooks)):
                    found, _, _ = tree.assign(book)
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - book[found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_pydict({"vec_id": ids.values, "label": labels.values,
                                                  "code": [row.tobytes().hex() for row in codes], "error": error})

    return trees.select("ids", "labels", "trees").mapInArrow(write, "vec_id bigint, label string, code string, error bigint")


def compress_vectors(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code every usable vector of ``table`` (``vec_id``, ``embedding``, ``label``).

    Codebooks start as the parts of the ``entries`` vectors (256 at most) with the smallest ``vec_id``. Returns ``vec_id``, ``code``,
    ``error``, ``label_error`` (errors summed over rows of equal label, nulls together) and ``codebooks_sha256``.
    """
    vectors, length = usable_vectors(table, parts)
    first = vectors.orderBy("vec_id", "embedding").limit(entries).collect()
    start = _parts(np.array([r["embedding"] for r in first]).reshape(len(first), length), parts) if first else None
    codebooks = [start[:, i] for i in range(parts)] if first else [np.zeros((0, 1), np.int64)] * parts
    trees = build_trees(vectors, length or 1, parts)
    for _ in range(rounds):
        codebooks = refine(trees, codebooks)
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    coded = stored(write_codes(trees, codebooks))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
