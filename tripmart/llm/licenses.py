"""Finds licence notices and full licence texts in documents by likeness to templates.

Lines and paragraphs are normalised to lower-case words and compared with licence
templates by the Dice coefficient over word bigrams: twice the shared bigrams,
divided by the bigrams of both. A coefficient of ``t`` is out of reach when one
side has more than ``(2 - t) / t`` times the bigrams of the other, so only
templates of a fitting size are compared. Names and version numbers that tell
related licences apart must match besides.

Full texts span paragraphs. They are sought in runs of words whose bigrams are
mostly those of a licence, wherever these begin and end.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import rows_in_blocks

MIN_DICE = 0.8
# Notices by which texts name their licence, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    # Both BSD licences begin so. Where their conditions follow, the full text tells which it is.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
for _name, _kind, _version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
                               ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_kind}General Public License, version {_version}."),
        (_name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{_kind}General Public License as published by the Free Software Foundation, either version {_version} "
                "of the License, or (at your option) any later version.")]
for _name, _kind in [("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                     ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")]:
    for _version, _reach in [("4.0", "International"), ("3.0", "Unported")]:
        TEMPLATES += [(f"CC-{_name}-{_version}", f"Licensed under CC {_name} {_version}."),
                      (f"CC-{_name}-{_version}",
                       f"This work is licensed under a Creative Commons Attribution{_kind} {_version} {_reach} License.")]
MAX_GAP = 100  # A run of words ends where so many more bigrams are foreign than known.
_WORD = re.compile(r"[^\W_]+")
_KIND = re.compile(r"\b(lesser|library(?= general)|affero|sharealike|sa|noncommercial|nc|noderivatives|nd|[23](?= clause))\b")
_VERSION = re.compile(r"\b(?:version|v|license|by|sa|nc|nd|attribution|sharealike|noncommercial|noderivatives) ?(\d)\b(?: (\d)\b)?")
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_notices", pa.int64()), ("license", pa.string()), ("dice", pa.float64()),
                    ("licenses", pa.list_(pa.string()))])


def bigrams(text: str) -> Counter:
    words = _WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


def marks(words: list[str]) -> tuple[set[str], set[tuple[str, str]]]:
    """What tells related licences apart: words of their names, and version numbers."""
    text = " ".join(words)
    return set(_KIND.findall(text)), {(major, minor or "0") for major, minor in _VERSION.findall(text)}


@lru_cache(maxsize=1)
def full_texts() -> list[tuple[str, str]]:
    """Licences and their whole texts."""
    return [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def runs(pairs: list[tuple[str, str]], known: Counter | set, least: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``pairs`` with at least ``least`` more known than foreign ones."""
    begin = end = score = peak = 0
    last = -1
    for i in [i for i, pair in enumerate(pairs) if pair in known]:
        score -= i - last - 1
        if score <= 0 or peak - score > MAX_GAP:
            if peak >= least:
                yield begin, end
            begin, score, peak = i, 0, 0
        score, last = score + 1, i
        if score > peak:
            peak, end = score, i + 1
    if peak >= least:
        yield begin, end


class LicenseScanner:
    """Compares passages with notices and full texts, each given as pairs of licence and text."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float = MIN_DICE,
                 texts: list[tuple[str, str]] | None = None):
        self.templates = [(name, grams, grams.total(), marks(_WORD.findall(text.lower())))
                          for name, text in templates if (grams := bigrams(text))]
        self.texts = [(name, grams, grams.total()) for name, text in texts or [] if (grams := bigrams(text))]
        self.text_pairs = {pair for _, grams, _ in self.texts for pair in grams}
        # Of the bigrams of a run like a text, a share of t / (2 - t) is known at least, and so is that of the text.
        share = min_dice / (2 - min_dice)
        self.least_excess = (2 * share - 1) * share
        self.shortest_text = min((size for *_, size in self.texts), default=0)
        self.min_dice = min_dice
        self.known = {word for _, grams, *_ in self.templates for pair in grams for word in pair}
        sizes = [size for _, _, size, _ in self.templates] or [0]
        ratio = (2 - min_dice) / min_dice
        self.shortest, self.longest = min(sizes) / ratio, max(sizes) * ratio

    def best(self, words: list[str]) -> tuple[float, str] | None:
        """The likeliest licence of a passage, if it reaches the least coefficient."""
        size = len(words) - 1
        # Most words of a notice are words of its template.
        if not self.shortest <= size <= self.longest or sum(w in self.known for w in words) < self.min_dice / 2 * size:
            return None
        grams, found = Counter(zip(words, words[1:])), []
        for name, template, template_size, (kind, versions) in self.templates:
            if self.min_dice * (size + template_size) <= 2 * min(size, template_size):
                dice = 2 * (grams & template).total() / (size + template_size)
                if dice >= self.min_dice:
                    own_kind, own_versions = marks(words)
                    if kind == own_kind and versions <= own_versions:
                        found.append((dice, name))
        return max(found, default=None)

    def whole_texts(self, words: list[str]) -> list[tuple[int, int, float, str]]:
        """Where full licence texts begin and end among the words, with coefficient and licence."""
        pairs, found = list(zip(words, words[1:])), []
        if len(pairs) < self.shortest_text * self.min_dice / (2 - self.min_dice):
            return []
        for begin, end in runs(pairs, self.text_pairs, self.least_excess * self.shortest_text):
            for name, text, size in self.texts:
                for a, b in runs(pairs[begin:end], text, self.least_excess * size):
                    copies = max(1, round((b - a) / size))
                    edges = [begin + a + (b - a) * k // copies for k in range(copies + 1)]
                    for first, last in zip(edges, edges[1:]):
                        dice = 2 * (Counter(pairs[first:last]) & text).total() / (last - first + size)
                        if dice >= self.min_dice:
                            # The Affero licence has the text of the GPL but for its title and one section.
                            affero = name == "GPL-3.0" and "affero" in words[max(0, first - 5):first + 10]
                            found.append((dice, "AGPL-3.0" if affero else name, first, last + 1))
        best: list[tuple[int, int, float, str]] = []
        for dice, name, first, last in sorted(found, reverse=True):
            if all(last - 1 <= a or b - 1 <= first for a, b, *_ in best):
                best.append((first, last, dice, name))
        return best

    def scan(self, text: str | None) -> Iterator[tuple[float, str]]:
        """Full licence texts, and licences of the other paragraphs; where a paragraph is no notice, of its lines."""
        paragraphs = [[_WORD.findall(line) for line in paragraph.split("\n")]
                      for paragraph in re.split(r"\n\s*\n", (text or "").lower())]
        whole = self.whole_texts([w for lines in paragraphs for line in lines for w in line]) if self.texts else []
        yield from ((dice, name) for *_, dice, name in whole)
        at = 0
        for lines in paragraphs:
            left = []
            for line in lines:
                if not any(a < at + len(line) and at < b for a, b, *_ in whole):
                    left.append(line)
                at += len(line)
            notice = self.best([w for line in left for w in line])
            yield from [notice] if notice else filter(None, map(self.best, left if len(left) > 1 else []))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """Scan ``docs`` (``doc_id``, ``text``) for licence notices, and for full texts unless ``templates`` are given.

    Returns a row per row of ``docs``: ``doc_id``, ``n_notices``, the ``license``
    with the highest coefficient (of equals the last by name) and that ``dice``,
    and all ``licenses`` found, in order of name. Documents without a notice,
    and null texts, have 0 notices, a null licence and an empty list.
    """
    scanner = (LicenseScanner(TEMPLATES, min_dice, full_texts()) if templates is None
               else LicenseScanner(templates, min_dice))

    def row(doc_id, text):
        found = list(scanner.scan(text))
        dice, name = max(found, default=(None, None))
        yield doc_id, len(found), name, dice, sorted({n for _, n in found})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: rows_in_blocks(batches, _FOUND, row),
        "doc_id bigint, n_notices bigint, license string, dice double, licenses array<string>")
