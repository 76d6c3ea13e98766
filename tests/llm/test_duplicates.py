"""Near-duplicates and repeated passages against brute force. Texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash

from tripmart.llm import components, queries, simhash, substring_dedup

RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(400)]


def _text(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_fingerprint_follows_its_definition():
    words = "The quick\tbrown  Fox jumps over The lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash("The quick\tbrown  Fox jumps over The lazy dog") == expected
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_linking_pairs_connect_what_all_links_connect():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds[rng.integers(0, 40, 900)] ^ np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64),
                                       seeds]))
    assert _groups(len(prints), simhash.linking_pairs(prints, 2)) == _groups(len(prints), [
        (i, j) for i in range(len(prints)) for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints) <= 2)])


def _groups(n, pairs):
    lowest = list(range(n))

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i
    for a, b in pairs:
        a, b = sorted((root(a), root(int(b))))
        lowest[b] = a
    return [root(i) for i in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["item"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}


def test_near_duplicates_group_and_one_stays(documents):
    long = _text(900)
    texts = [long, _text(300), long, long + " end", None, "", _text(5)]
    docs = documents([(10 - i, t) for i, t in enumerate(texts)])
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups == {10: 7, 9: 9, 8: 7, 7: 7, 6: 5, 5: 5, 4: 4}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [4, 5, 7, 9]


def test_a_crowded_key_is_compared_in_parts(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 8)
    rows = [(1 << i,) for i in range(40)]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint bigint"), 4).collect()
    places = [(r["a"].bit_length() - 1, r["b"].bit_length() - 1) for r in links]
    assert set(_groups(40, places)) == {0}


def test_links_equal_all_comparisons(spark, documents):
    rng = np.random.default_rng(8)
    seeds = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    changed = [int(s) for s in seeds]
    for s in seeds:  # up to five changed bits, so some lie just beyond the radius
        for n in range(1, 6):
            changed.append(int(s) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    prints = np.unique(np.array(changed, np.uint64))
    place = {int(v): i for i, v in enumerate(prints.astype(np.int64))}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in place], "fingerprint bigint"), 4).collect()
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert _groups(len(prints), [(place[r["a"]], place[r["b"]]) for r in links]) == _groups(
        len(prints), [(i, j) for i, j in zip(*np.nonzero(close)) if i < j])


def test_one_row_of_a_group_stays_whatever_the_ids(documents):
    long, other = _text(300), _text(300)
    docs = documents([(3, long), (3, long), (3, other), (None, long + " end"), (None, other), (None, _text(200)), (2, None)])
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:20]) for r in kept) == sorted(
        [(3, long[:20]), (3, other[:20]), (0, docs.collect()[5]["text"][:20]), (2, "")])
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_repeated_passages_equal_brute_force(documents):
    shared = _text(45)
    texts = [_text(60) + " " + shared, None, "", shared + "\n" + _text(30), _text(10), "same " * 70,
             _text(25) + "  " + shared[:len(shared) // 2] + " " + _text(25), shared, shared,
             " ".join([shared] * 3) + " " + _text(15), "a\x1cb\x85c " * 30]
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(documents(texts), 20).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        row = rows[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(gone))
        assert row["kept_text"].encode().split() == [w for i, w in enumerate(words) if i not in gone]
        places = [i for f in row["factors"] for i in range(f["first_word"], f["first_word"] + f["n_words"])]
        assert sorted(gone) == places
        for f in row["factors"]:
            source, at, n = (texts[f["source_doc"]] or "").encode().split(), f["source_word"], f["n_words"]
            assert words[f["first_word"]:f["first_word"] + n] == source[at:at + n]
            assert (f["source_doc"], at) < (doc_id, f["first_word"])


def test_factors_follow_their_sources(documents):
    one, two = _text(70), _text(50)
    texts = [_text(9) + " " + one, two, _text(30) + " " + one + " " + two + " " + _text(5), one + " " + two]
    rows = substring_dedup.remove_repeated_passages(documents(texts), 20).orderBy("doc_id").collect()
    assert [[tuple(f) for f in r["factors"]] for r in rows] == [
        [], [], [(30, 70, 0, 9), (100, 50, 1, 0)], [(0, 60, 0, 9), (60, 20, 2, 90), (80, 40, 1, 10)]]


def test_rows_without_an_id_or_with_a_shared_one_keep_their_own_text(documents):
    long, other, large = _text(60), _text(60), 1 << 60
    docs = documents([(large + 1, long), (None, long), (large + 5, long), (large + 5, other), (large + 7, None)])
    rows = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or 0, r["kept_text"]) for r in rows) == sorted(
        [(large + 1, long), (0, long), (large + 5, ""), (large + 5, other), (large + 7, "")])


def test_untouched_text_and_columns_stay(documents):
    docs = documents(["one  two\n three ", None])
    out = substring_dedup.without_repeated_passages(docs)
    assert out.columns == docs.columns
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["one  two\n three ", None]


def test_digest_keeps_the_space_before_a_line_separator(spark, documents, tmp_path):
    text = "some words \u2028"
    documents([text + " "]).write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.text_without_repeats(spark, str(tmp_path)).first()
    assert row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()
