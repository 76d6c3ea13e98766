"""Languages, quality, fingerprints, licences and the pipeline on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.llm import fuzzy_hash, language_id, licenses, quality_model, quality_rules

RNG = random.Random(9)
ENGLISH = "the of and to in that is was for with house water morning people between under garden little".split()
GERMAN = "der die und das den ist von mit ein nicht haus wasser morgen leute zwischen unter garten klein".split()


def _prose(words, n=120):
    return " ".join(RNG.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def models():
    return language_id.LanguageModels({"en": [_prose(ENGLISH) for _ in range(40)], "de": [_prose(GERMAN) for _ in range(40)]})


def test_language_held_out_accuracy_and_rejection(models):
    found = [models.identify(_prose(words, 30)) for words in (ENGLISH, GERMAN) for _ in range(50)]
    assert [f[0] for f in found] == ["en"] * 50 + ["de"] * 50 and all(f[3] for f in found)
    assert models.identify("Совсем другой язык, которого модель не знает. " * 5)[3] is False
    assert models.identify(None) == models.identify("12 !") == ("und", 0.0, None, False)


def test_model_probabilities_sum_to_one(models):
    import numpy as np
    line = language_id.letters("the water")
    alphabet = [0, *{int(c) for t in (ENGLISH + GERMAN) for c in language_id.letters(t) if c}]
    one = [np.exp(-models.cross_entropy(np.append(line, np.uint32(c))) * (len(line) + 1)
                  + models.cross_entropy(line) * len(line)) for c in alphabet]
    assert np.all(np.abs(np.sum(one, axis=0) - 1) < 0.05)


def test_quality_held_out_accuracy():
    good = [_prose(ENGLISH) for _ in range(120)]
    bad = [" ".join(w + RNG.choice(["###", "$$$"]) for w in _prose(ENGLISH).split()) for _ in range(120)]
    model = quality_model.QualityModel(good[:80], bad[:80])
    assert min(map(model.score, good[80:])) > 0.5 > max(map(model.score, bad[80:]))
    assert 0 <= model.score(None) == model.score("") <= 1


def test_quality_of_long_texts_equals_that_of_their_parts():
    words = [f"{a}{b}" for a in ENGLISH for b in GERMAN]
    good, bad = ([_prose(half) for _ in range(300)] for half in (words[::2], words[1::2]))
    model = quality_model.QualityModel(good[:150], bad[:150])
    assert model.difference(" ".join(bad[150:] * 10)) < 0.7 * model.difference(" ".join(bad[150:155])) < 0
    assert model.score(" ".join(bad[150:] * 10)) < 0.1 and model.score(" ".join(good[150:] * 10)) > 0.9


def test_learning_uses_labelled_documents_alone(spark, documents):
    docs = documents([_prose(ENGLISH) for _ in range(20)] + ["### " * 50] * 20)
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(99, None)], "doc_id bigint, quality int")
    model = quality_model.learn_quality(docs, labels)
    rows = docs.select(quality_model.quality_column(F.col("text"), model).alias("s")).collect()
    assert sum(r["s"] for r in rows[:20]) > sum(r["s"] for r in rows[20:])


def test_rule_counts_equal_brute_force(documents):
    texts = [None, "", "one two", _prose(ENGLISH, 80) + "\nsame line\nsame line\n \n#5 $ <b>", "a b c " * 40,
             "x y z w x y z w q", _prose(GERMAN, 250), "\t a\x0bb\x1cc  d "]
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(documents(texts)).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {k for i, t in enumerate(triples) if often[t] > 1 for k in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = rows[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rules_reject_symbols_among_prose(documents):
    texts = [_prose(ENGLISH) for _ in range(30)] + [" ".join(w + "###" for w in _prose(ENGLISH, 60).split())]
    kept = [r["kept"] for r in quality_rules.judge_documents(documents(texts)).orderBy("doc_id").collect()]
    assert not kept[-1] and sum(kept) > 15


def test_common_words_come_from_each_language(documents):
    """Two made-up languages; a text is judged by the words of its own."""
    often = {"xa": [f"ka{c}" for c in "bdfglmnprs"], "xb": [f"{c}où" for c in "bdfglmnprs"]}
    rare = [f"{a}{b}" for a in ENGLISH for b in GERMAN]
    docs = documents([]).union(documents([_prose(6 * often["xa"] + rare[:50], 90) + " 7 7 ###" for _ in range(40)], "xa")).union(
        documents([(100 + i, _prose(6 * often["xb"] + rare[50:100], 90)) for i in range(40)], "xb")).union(
        documents([(999, _prose(rare, 90))], None))
    assert quality_rules.frequent_words(docs) == sorted(often["xa"] + often["xb"])
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs).collect()}
    assert not kept[999] and sum(kept.values()) > 70


@pytest.mark.parametrize("n_words", [60, 150, 400, 3000])
def test_rules_reject_prose_without_common_words(documents, n_words):
    rare = ENGLISH[10:]
    usual = 12 * ["the", "of", "and", "to"] + rare
    texts = [_prose(usual + [f"{a}{b}" for a in rare for b in rare], n) for n in (60, 150, 400) for _ in range(40)]
    without = _prose([f"{a}{b}" for a in rare for b in rare], n_words)
    rows = quality_rules.judge_documents(documents([*texts, without])).orderBy("doc_id").collect()
    assert not rows[-1]["base_failed"] and not rows[-1]["kept"]
    assert sum(r["kept"] for r in rows) > 0.8 * len(texts)


def test_edited_fingerprints_stay_near(documents):
    texts = [_prose([f"{a}{b}" for a in ENGLISH for b in GERMAN], 300) for _ in range(12)] + [None, "", "é"]
    rows = {r["doc_id"]: r for r in fuzzy_hash.edited_with_next(documents(texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        n = len(text) // 3
        edited = text[:len(text) - n] + following[:n]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["fingerprint"] == fuzzy_hash.fuzzy_hash(text)
        assert rows[i]["edited_fingerprint"] == fuzzy_hash.fuzzy_hash(edited)
    assert all(rows[i]["near_edited"] > 0.4 > rows[i]["near_next"] for i in range(1, 12))


def test_signatures_of_repetitive_texts_stay_short():
    found = fuzzy_hash.fuzzy_hash("a" * 400_000)
    assert all(len(part) <= fuzzy_hash.SIGNATURE for part in found.split(":")[1:])
    assert found != fuzzy_hash.fuzzy_hash("b" * 400_000)


def test_models_learn_from_whole_texts_within_their_bounds(documents, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_CHARACTERS", 10_000)
    learned = []
    monkeypatch.setattr(language_id, "LanguageModels", learned.append)
    texts = [_prose(ENGLISH, 90) for _ in range(60)] + ["x" * 1_001]
    language_id.learn_languages(documents(texts))
    assert set(learned[0]["en"]) < set(texts[:60]) and 8_000 < sum(map(len, learned[0]["en"])) <= 10_000


def test_licences_by_likeness(documents):
    texts = ["Some prose.\nReleased under the MIT license\nMore prose.", "this work is licensed under the gnu general "
             "public license, version 3", "The license to drive was under review.", None, "", "MIT " * 2000]
    rows = licenses.find_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [r["license"] for r in rows] == ["MIT", "GPL-3.0", None, None, None, None]
    assert licenses.find_licenses(documents([])).count() == 0


def test_related_licences_and_full_texts():
    scanner = licenses.LicenseScanner(licenses.TEMPLATES, texts=licenses.full_texts())
    for name, text in licenses.TEMPLATES + licenses.full_texts():
        for around in (text, f"{_prose(ENGLISH)}\n{text}\n{_prose(ENGLISH)}"):
            assert {n for _, n in scanner.scan(around)} == {name}, text[:80]
    texts = dict(licenses.full_texts())
    both = texts["MIT"] + _prose(ENGLISH) + "\n\n" + texts["Apache-2.0"] + texts["MIT"]
    assert sorted(n for _, n in scanner.scan(both)) == ["Apache-2.0", "MIT", "MIT"]
    assert not list(scanner.scan("This work is licensed under the GNU General Public License, version 7."))
    affero = texts["GPL-3.0"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC", 1)
    assert [n for _, n in scanner.scan(affero)] == ["AGPL-3.0"]
