"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one before
kept, and all but the last return the columns of ``documents``. ``run`` writes
every stage to the shared folder as Parquet and reads it back for the next, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import byte_level, language_id, packing, quality_rules, simhash, substring_dedup
from tripmart.llm.batches import let_workers_import
from tripmart.session import new_location
from tripmart.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages the table names; texts without letters go.

    Where the table names no language, all texts with letters stay.
    """
    let_workers_import(spark)
    models = language_id.learn_languages(docs)
    if not models.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language_id.language_column(F.col("text"), models)["accepted"])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Each row is judged for itself, also if it shares its id or has none."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    judged = quality_rules.judge_documents(keyed.withColumn("doc_id", F.col("_row")))
    rejected = judged.filter("not kept").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(rejected, "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    let_workers_import(spark)
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that earlier text has."""
    let_workers_import(spark)
    return substring_dedup.without_repeated_passages(docs, min_words=20)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    let_workers_import(spark)
    return packing.pack_documents(docs, byte_level.default_path("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        location = new_location(spark, name)
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
