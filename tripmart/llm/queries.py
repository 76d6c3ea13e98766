"""The operators of this subpackage, applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (byte_level, fuzzy_hash, importance, language_id, licenses, packing, quality_model,
                          quality_rules, simhash, substring_dedup, token_counts, url_filters, vector_codes)
from tripmart.llm.batches import let_workers_import
from tripmart.sources.tables import read_table

CAPACITY = 2048

# Sections of the web that are taken or left whatever links say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    let_workers_import(spark)
    return read_table(spark, sf_dir, "documents")


def _held_out(folds: int, fold: int):
    """Documents whose ``doc_id`` falls into one fold; models never learn from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.find_licenses(_documents(spark, sf_dir))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _documents(spark, sf_dir), _held_out(5, 0)
    model = quality_model.learn_quality(docs.filter(~held_out), read_table(spark, sf_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_model.quality_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of every document whose fingerprints over four-word shingles lie within four bits."""
    groups = simhash.near_duplicates(_documents(spark, sf_dir), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs, held_out = _documents(spark, sf_dir), _held_out(3, 1)
    models = language_id.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language_column(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.confidence").alias("score"), "found.accepted")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir), byte_level.default_path("word_bpe_49k.json"), CAPACITY)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    docs = _documents(spark, sf_dir)
    count = token_counts.token_count(F.col("text"), byte_level.default_path("word_bpe_49k.json"))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CAPACITY))


def fingerprints_after_edit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it stays after an edit of its end."""
    return fuzzy_hash.edited_with_next(_documents(spark, sf_dir))


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages of 20 words or more, and a digest of the rest."""
    parsed = substring_dedup.remove_repeated_passages(_documents(spark, sf_dir), min_words=20)
    blank = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.regexp_replace("kept_text", blank, " "), r"^ | \z", "")
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def byte_level_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as digests."""
    docs = _documents(spark, sf_dir)
    coded = byte_level.round_trip_column(F.col("text"), byte_level.default_path("byte_bpe_multi_50k.tiktoken"))
    return (docs.select("doc_id", coded.alias("coded"))
            .select("doc_id", "coded.n_tokens", F.sha2("coded.ids", 256).alias("ids_sha256"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge_documents(_documents(spark, sf_dir))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn in favour of those that read like the benchmark texts."""
    docs = _documents(spark, sf_dir)
    return importance.draw_like_target(docs, read_table(spark, sf_dir, "benchmark"), percent=5, min_words=20)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which web pages to take, by address rules and by the company their hosts keep."""
    return url_filters.judge_pages(read_table(spark, sf_dir, "pages"), URL_RULES)


def vector_codes_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as sixteen bytes, with the error this makes per vector and per label."""
    let_workers_import(spark)
    return vector_codes.compress_vectors(read_table(spark, sf_dir, "embeddings"))
