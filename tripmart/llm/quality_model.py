"""Quality scores from how well text compresses with known good and known bad text.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed with each, in blocks that all start from
the fresh dictionary, so that a long text profits from it as much as a short one.
The difference of the two sizes, divided by the length of the text, becomes a
probability by logistic regression on labelled texts that neither dictionary has
seen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE_TEXTS = 2_000  # Per label.
DICTIONARY_CHARACTERS = 4_000_000  # Of the texts that one dictionary is built from, together.
BLOCK_BYTES = 4_096
DICTIONARY_BYTES = 112_640
LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    if dictionary:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data)


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class QualityModel:
    """Probability that a text would be labelled good.

    ``good`` and ``bad`` are sampled texts and ``odds`` how many good texts there
    are for each bad one, where that differs from the samples. ``measure`` gives
    the difference, length and label of whole texts that are not among them.
    Without it, every second text is kept out of the dictionaries and measured.
    """

    def __init__(self, good: list[str], bad: list[str], odds: float | None = None,
                 measure: Callable[[QualityModel], list[tuple[float, int, int]]] | None = None):
        step = 1 if measure else 2
        self.good, self.bad = (_dictionary([t.encode() for t in texts[::step]]) for texts in (good, bad))
        unseen = measure(self) if measure else [(self.difference(t), len(t), label) for label, texts in
                                                ((1, good[1::2]), (0, bad[1::2])) for t in texts]
        self.scale = max(float(np.median([abs(d) for d, *_ in unseen])), 1e-6) if unseen else 1.0
        labels = np.array([label for *_, label in unseen], float)
        self.weights = _logistic_fit(np.array([self._features(d, n) for d, n, _ in unseen]).reshape(-1, 3), labels)
        if odds and 0 < labels.sum() < len(labels):
            self.weights[-1] += np.log(odds) - np.log(labels.sum() / (len(labels) - labels.sum()))

    def difference(self, text: str | None) -> float:
        """How many bytes per byte of text the good dictionary saves over the bad one."""
        data = (text or "").encode()
        good, bad = (sum(len(_compressor(d).compress(data[i:i + BLOCK_BYTES]))
                         for i in range(0, len(data), BLOCK_BYTES)) for d in (self.good, self.bad))
        return (bad - good) / (len(data) + 1)

    def _features(self, difference: float, length: int) -> tuple[float, float, float]:
        """The difference in usual differences, how short the text is, and 1 for the intercept.

        Sizes say little about a text of few words, so the calibration knows of the length.
        """
        return float(np.clip(difference / self.scale, -3, 3)), 1 / (1 + length / 100), 1.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self._features(self.difference(text), len(text or ""))))))


def _logistic_fit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights by Newton's method with a weak pull towards zero."""
    weights, pull = np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, x.T @ (y - p) - pull @ weights)
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    A sample is enough: per label the ``SAMPLE_TEXTS`` documents whose ``doc_id``
    hashes lowest. Every second one is for the dictionaries: whole texts, as many as
    ``DICTIONARY_CHARACTERS`` hold, without single ones of over a tenth of that. The others are measured where
    they lie. Only a few times as many labels are sorted to choose them, however many there are.
    Without documents or labels, all texts score alike.
    """
    marked = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    steps = 1 << 30
    good_share, bad_share = (min(steps, 8 * SAMPLE_TEXTS * steps // max(1, counts.get(q, 0))) for q in (1, 0))
    low_hash = F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < F.when(F.col("quality") == 1, good_share).otherwise(bad_share)
    lowest = Window.partitionBy("quality").orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(steps)), "doc_id")
    sample = (marked.filter(low_hash).distinct()
              .withColumn("at", F.row_number().over(lowest)).filter(F.col("at") <= SAMPLE_TEXTS))
    sampled = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(sample), "doc_id")
    so_far = Window.partitionBy("quality").orderBy("at", "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = (sampled.filter("at % 2 = 1").filter(F.length("text") <= DICTIONARY_CHARACTERS // 10)
            .withColumn("characters", F.sum(F.length("text")).over(so_far))
            .filter(F.col("characters") <= DICTIONARY_CHARACTERS).orderBy("at", "doc_id", "text").collect())
    good, bad = ([r["text"] for r in rows if r["quality"] == q] for q in (1, 0))

    def measure(model: QualityModel) -> list[tuple[float, int, int]]:
        difference = _per_text(F.col("text"), model.difference).alias("difference")
        return [tuple(r) for r in sampled.filter("at % 2 = 0").select(difference, F.length("text"), "quality").collect()]

    return QualityModel(good, bad, counts.get(1, 0) / max(1, counts.get(0, 0)), measure)


def _per_text(text: Column, value: Callable[[str | None], float]) -> Column:
    @F.pandas_udf("double")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(value, texts)), dtype="float64")

    return values(text)


def quality_column(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1; null texts score like empty ones."""
    return _per_text(text, model.score)
