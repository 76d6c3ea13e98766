"""Vector codes against plain Lloyd rounds over all entries. Vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import pytest

from tripmart.llm import vector_codes
from tripmart.llm.batches import let_workers_import

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _brute_force(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in rows] for p in range(parts)]
    books = [vectors[:entries] for vectors in cut]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut[p]:
                members[nearest(books[p], v)[1]].append(v)
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e
                        for k, e in enumerate(books[p])]
    found = [[nearest(books[p], cut[p][i]) for p in range(parts)] for i in range(len(rows))]
    by_label = defaultdict(int)
    for (_, _, label), f in zip(rows, found):
        by_label[label] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[label], digest)
                  for (i, _, label), f in zip(rows, found))


@pytest.fixture(scope="module")
def table(spark):
    let_workers_import(spark)
    return lambda rows: spark.createDataFrame(rows, SCHEMA)


def test_codes_equal_plain_rounds(table, monkeypatch):
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(9)]
    rows = [(i, [round(m + rng.gauss(0, 0.05), 2) for m in rng.choice(middles)], rng.choice([1, 2, None]))
            for i in range(400)]
    rows += [(400 + i, rows[5][1], 2) for i in range(150)]
    odd = [(-5, None, 1), (-4, [], 1), (-3, [None] + [1.0] * 11, 1), (-2, [math.nan] + [1.0] * 11, 1),
           (-1, [math.inf] * 12, None)]
    rows = [(i, v and [float(f"{x:.2f}") if x is not None else None for x in v], label) for i, v, label in rows + odd]
    stored = [(r["vec_id"], r["embedding"], r["label"]) for r in table(rows).collect()]  # as 32-bit floats
    found = sorted(tuple(r) for r in vector_codes.compress_vectors(table(rows), parts=4, entries=16, rounds=2).collect())
    assert found == _brute_force(stored, 4, 16, 2)


def test_fewer_vectors_than_entries_and_equal_vectors(table):
    rows = [(3, [0.5, -0.5], 1), (3, [0.5, -0.5], 1), (4, [0.5, -0.5], None)]
    found = sorted(tuple(r) for r in vector_codes.compress_vectors(table(rows), parts=2, entries=64).collect())
    assert found == _brute_force(rows, 2, 64, 2)


def test_empty_table_and_clashing_columns(table):
    rows = table([(1, [1.0] * 16, 5)])
    assert vector_codes.compress_vectors(rows.limit(0)).collect() == []
    extra = rows.selectExpr("*", "1 as code", "2 as error", "3 as same", "4 as n", "5 as ids")
    assert vector_codes.compress_vectors(extra).first()["error"] == 0


def test_vectors_that_do_not_cut_evenly_are_named(table):
    with pytest.raises(ValueError, match="do not cut into 16 equal parts"):
        vector_codes.compress_vectors(table([(1, [1.0] * 10, 0)]))
