"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of the next character given the ``ORDER - 1`` before
it. The models of all languages share sorted arrays of n-gram hashes with one
column of log-probabilities per language, so a text's n-grams are looked up once.
The language with the lowest cross-entropy per character wins. A text is
rejected when it has no letters, or when its cross-entropy lies above what the
winner's own texts of that length show and near that of guessing letters.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ORDER = 4
SAMPLE_TEXTS = 400  # Per language, at most,
SAMPLE_CHARACTERS = 1_200_000  # with so many characters together.
UNKNOWN = "und"
LONG = 1_000  # Characters from which on a longer text is no more even.
MARGIN = 1.5  # A text is rejected beyond so many times the largest deviation that its language's own texts show,
GUESSED = 0.75  # and beyond this part of the way from the usual cross-entropy to that of guessing letters.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter for each code point, 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if unicodedata.category(character := chr(code))[0] == "L":
            table[code] = ord(character.lower()[0])
    return table


def letters(text: str | None) -> np.ndarray:
    """Lower-case letters of a text as code points, each run of other characters as one 0, and 0 at both ends."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[np.uint32(0)], codes, [np.uint32(0)]])
    return codes[(codes != 0) | np.append(codes[1:] != 0, True)]


def gram_hashes(codes: np.ndarray, n: int, ends: np.ndarray | slice | None = None) -> np.ndarray:
    """Hash of the ``n`` characters that end at each position, or at ``ends``; positions before the text count as 0."""
    total = np.zeros(len(codes) if ends is None else len(ends), np.uint64)
    for back in range(n - 1, -1, -1):
        total *= _FACTOR
        if ends is not None:
            total += codes[ends - back]
        else:
            total[back:] += codes[:len(codes) - back]
    total = (total ^ total >> np.uint64(31)) * _FACTOR
    return total ^ total >> np.uint64(29)


class SortedHashes:
    """A sorted array of hashes, with the place where each value of their leading bits begins."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(1, (8 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        edges = np.searchsorted(keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        self.begins = np.minimum(edges[:-1], len(keys) - 1).astype(np.int64)
        self.most = int(np.diff(edges).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands, and whether it does."""
        rows = self.begins[(hashes >> self.shift).view(np.int64)]
        known = self.keys[rows] == hashes
        for _ in range(1, self.most):
            left = np.flatnonzero(~known)
            further = np.minimum(rows[left] + 1, len(self.keys) - 1)
            rows[left], known[left] = further, self.keys[further] == hashes[left]
        return rows, known


@dataclass
class Level:
    """N-grams of one length, and the contexts that may precede their last character.

    ``scores`` has log-probabilities and ``backoffs`` the logarithm of what a
    context leaves to the model of one character less, a column per language.
    """
    grams: SortedHashes
    scores: np.ndarray
    contexts: SortedHashes
    backoffs: np.ndarray

    def __post_init__(self):
        self.columns = list(np.ascontiguousarray(self.scores.T))


class LanguageModels:
    """Models of several languages, learned from texts of each.

    Every second text is kept out of the models and shows what cross-entropy is
    usual for its language.
    """

    def __init__(self, texts: dict[str, list[str]], discount: float = 0.75):
        self.languages = sorted(texts)
        codes = {name: [letters(t) for t in texts[name]] for name in self.languages}
        # Before each character stand the grams of 1 to ORDER characters that end with it.
        seen = []
        for name in self.languages:
            line = np.concatenate([np.zeros(ORDER, np.uint32), *(codes[name][::2])])
            seen.append([gram_hashes(line, n)[ORDER - 1:] for n in range(ORDER + 1)])
        self.levels: list[Level] = []
        for n in range(1, ORDER + 1 if self.languages else 1):
            self.levels.append(self._level(n, seen, discount))
        self.usual = np.ones((len(self.languages), 2))
        for i, name in enumerate(self.languages):
            held_out = [c for c in codes[name][1::2] or codes[name] if len(c) > 2]
            if held_out:
                length = np.array([len(c) for c in held_out])
                entropy = np.array([self.cross_entropy(c)[i] for c in held_out])
                mean = np.average(entropy, weights=length)
                self.usual[i] = mean, max(((entropy - mean) * np.sqrt(np.minimum(length, LONG))).max(), 1.0)

    def _level(self, n: int, seen: list[list[np.ndarray]], discount: float) -> Level:
        """Interpolated model: discounted counts, and for the rest the model of one character less.

        Grams of the highest order count as often as they occur, shorter ones
        once for each different character before them.
        """
        each = []
        for grams in seen:
            once = slice(1, None)
            if n < ORDER:
                once = np.unique(grams[n + 1][1:], return_index=True)[1] + 1
            found, first, count = np.unique(grams[n][once], return_index=True, return_counts=True)
            at = np.arange(len(grams[n]))[once][first]
            each.append((found, grams[n - 1][at], grams[n - 1][at - 1], count))
        grams, row = np.unique(np.concatenate([e[0] for e in each]), return_index=True)
        shorter = np.concatenate([e[1] for e in each])[row]
        before = np.concatenate([e[2] for e in each])[row]
        contexts = np.unique(before)
        context = np.searchsorted(contexts, before)
        lower = np.full((len(grams), len(seen)), 1 / (len(grams) + 1))
        if n > 1:
            lower = np.exp(self.levels[-1].scores[self.levels[-1].grams.find(shorter)[0]])
        scores, backoffs = np.empty(lower.shape), np.zeros((len(contexts), len(seen)))
        for i, (found, _, own_before, count) in enumerate(each):
            own = np.searchsorted(contexts, own_before)
            total = np.bincount(own, count, len(contexts))
            left = discount * np.bincount(own, minlength=len(contexts))
            backoff = np.where(total > 0, left / np.maximum(total, 1), 1.0)
            share = np.zeros(len(grams))
            share[np.searchsorted(grams, found)] = (count - discount) / total[own]
            scores[:, i] = np.log(share + backoff[context] * lower[:, i])
            backoffs[:, i] = np.log(backoff)
        return Level(SortedHashes(grams), scores, SortedHashes(contexts), backoffs)

    def cross_entropy(self, codes: np.ndarray) -> np.ndarray:
        """Mean negative log-probability per character under each language."""
        line = np.concatenate([np.zeros(ORDER, np.uint32), codes])
        ends = np.arange(ORDER, len(line))
        hashes, total = gram_hashes(line, ORDER)[ORDER:], np.zeros(len(self.languages))
        for n in range(ORDER, 0, -1):
            level = self.levels[n - 1]
            rows, known = level.grams.find(hashes)
            rows = rows[known]
            total += [column.take(rows).sum() for column in level.columns]
            ends = ends[~known]
            if not len(ends):
                break
            # Grams that no language has: what their context leaves, then one character less.
            rows, known = level.contexts.find(gram_hashes(line, n - 1, ends - 1))
            total += level.backoffs[rows[known]].sum(axis=0)
            hashes = gram_hashes(line, n - 1, ends)
        total -= len(ends) * np.log(len(self.levels[0].grams.keys) + 1)
        return -total / len(codes)

    def identify(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, confidence from 0 to 1, cross-entropy, and whether the text is accepted as that language."""
        codes = letters(text)
        if not codes.any() or not self.languages:
            return UNKNOWN, 0.0, None, False
        entropy = self.cross_entropy(codes)
        best = int(entropy.argmin())
        mean, spread = self.usual[best]
        confidence = 1 / np.exp((entropy[best] - entropy) * np.sqrt(len(codes))).sum()
        guessing = np.log(len(self.levels[0].grams.keys))
        accepted = entropy[best] - mean <= max(MARGIN * spread / np.sqrt(min(len(codes), LONG)),
                                               GUESSED * (guessing - mean))
        return self.languages[best], float(confidence), float(entropy[best]), bool(accepted)


def learn_languages(labelled: DataFrame) -> LanguageModels:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    A sample is enough: per language up to ``SAMPLE_TEXTS`` whole texts chosen by the hash of
    ``doc_id``, as many as ``SAMPLE_CHARACTERS`` hold; single texts of over a tenth of that are left out. Only a few
    times as many rows are sorted to choose them, however large the table. Rows
    without a language are not used.
    """
    usable = labelled.filter("lang is not null").filter(F.length("text") <= SAMPLE_CHARACTERS // 10)
    counts = usable.groupBy("lang").count().collect()
    steps = 1 << 30
    share = F.create_map(*[F.lit(v) for r in counts
                           for v in (r["lang"], min(steps, 4 * SAMPLE_TEXTS * steps // r["count"]))])
    low_hash = F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share[F.col("lang")] if counts else F.lit(False)
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "part")
    sample = (usable.filter(low_hash).select("doc_id", "lang", F.col("text").alias("part"))
              .withColumn("at", F.row_number().over(lowest)).filter(F.col("at") <= SAMPLE_TEXTS)
              .withColumn("characters", F.sum(F.length("part")).over(lowest.rowsBetween(Window.unboundedPreceding, 0)))
              .filter(F.col("characters") <= SAMPLE_CHARACTERS))
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "at").collect():
        texts.setdefault(row["lang"], []).append(row["part"])
    return LanguageModels(texts)


def language_column(text: Column, models: LanguageModels) -> Column:
    """``lang``, ``confidence``, ``cross_entropy`` and ``accepted`` of a text column.

    Texts without letters and null texts get the language ``und``, confidence 0
    and are not accepted. So do all texts where the models know no language.
    """
    @F.pandas_udf("lang string, confidence double, cross_entropy double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(models.identify, texts)),
                            columns=["lang", "confidence", "cross_entropy", "accepted"])

    return identify(text)
