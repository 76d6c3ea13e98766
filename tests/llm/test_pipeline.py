"""The pipeline's stages on made-up documents with extra columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import language_id

RNG = random.Random(2)
WORDS = [a + b for a in ("ra", "mo", "ti", "lu", "ken", "so") for b in ("ne", "la", "rit", "do", "mas", "vi", "per")]


def _text(n=150):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_tables_without_languages(spark, documents):
    unlabelled = documents(["Some words.", "12 34", None], lang=None)
    for docs in (documents([]), unlabelled):
        models = language_id.learn_languages(docs)
        found = docs.select(language_id.language_column(F.col("text"), models).alias("f")).select("f.*").collect()
        assert [tuple(r) for r in found] == [("und", 0.0, None, False)] * docs.count()
    assert corpus_pipeline.keep_known_languages(spark, documents([]), "").count() == 0
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()] == [0]


def test_stages_take_effect_and_keep_columns(spark, documents, tokenizer_dir):
    copy, passage = _text(), _text(60)
    texts = [_text() for _ in range(20)] + [copy, copy, _text() + " " + passage, _text() + " " + passage, "12 34", None]
    docs = documents(texts).withColumn("score", F.lit(1)).withColumn("count", F.lit("clash"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(seen["language_id"]) == set(range(24))
    assert set(seen["near_duplicates"]) == set(seen["quality_rules"]) - {21}
    assert passage in seen["repeated_passages"][22] and passage not in seen["repeated_passages"][23]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == set(seen["repeated_passages"])


def test_rows_without_an_id_are_judged_too(documents):
    docs = documents([(None, _text()), (None, "too short"), (7, _text()), (7, "short as well"), (8, None)])
    kept = corpus_pipeline.keep_good_text(None, docs, "").collect()
    assert sorted((r["doc_id"] or 0, len(r["text"]) > 100) for r in kept) == [(0, True), (7, True)]
