"""Importance resampling against a version that counts every feature of every text. Texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from zlib import crc32

from tripmart.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _features(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def _drawn(docs, target, percent, min_words):
    corpus = Counter(b for _, t in docs for b in _features(t)[1])
    wanted = Counter(b for t in target for b in _features(t)[1])
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n_words, found = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
                     for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))),
                     n_words >= min_words))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order[:percent * len(order) // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


def _found(df):
    return {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in df.collect()}


def test_draw_equals_counting_every_feature(documents):
    rng = random.Random(4)
    words = ["Tree", "sea", "É", "été", "3rd", "a", "don't", "x_y", "中文", "z" * 300]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", "\n", "\n\n", " \n ", ", ", "\t"]) for _ in range(n))

    texts = [text(rng.randrange(60)) for _ in range(60)]
    docs = list(enumerate([*texts, *texts[:20], None, "", "\n", "one\ntwo\nthree\nfour", "same line\n" * 40]))
    target = ["tree sea\nsea a", None, "3rd tree " * 30]
    found = _found(importance.draw_like_target(documents(docs), documents(target), percent=30, min_words=5))
    assert found == _drawn(docs, target, 30, 5)
    assert found[80] == (0, 0, found[80][2], None)


def test_equal_scores_go_to_the_smaller_id_and_repeated_rows_count_apart(documents):
    docs = documents([(7, "some words here")] * 4)
    rows = importance.draw_like_target(docs, documents(["some"]), percent=50, min_words=1).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 1, 2]


def test_empty_tables_and_clashing_columns(spark, documents):
    empty = documents(["x"]).limit(0)
    assert importance.draw_like_target(empty, documents(["x"])).collect() == []
    docs = documents(["a b"]).selectExpr("*", "1 as bucket", "2 as n", "3 as rank", "4 as place", "5 as w")
    out = importance.draw_like_target(docs, empty, percent=100, min_words=1)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"] and out.first()["rank"] == 1
