"""Each operator with its job configuration, exposed as ``job(spark, data_dir) -> DataFrame``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a
subset (doc_id, quality, toxic) and the ``benchmark`` to exclude from training (item_id, text).
Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.decontamination import find_leaks
from pressbox.llm.frames import sanitized_text
from pressbox.llm.language_id import identify_languages, train_dictionaries
from pressbox.llm.near_duplicates import NearDuplicateDetector
from pressbox.llm.packing import tokenize_and_chunk, pack_chunks
from pressbox.llm.quality_rules import apply_cutoffs, calibrate_cutoffs
from pressbox.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretLedger
from pressbox.llm.sharding import shuffle_into_shards
from pressbox.llm.substring_dedup import remove_repeated_passages
from pressbox.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from pressbox.llm.token_counts import count_tokens
from pressbox.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from pressbox.sources.readers import table_path
from pressbox.workspace import make_unique_path, stored

NUM_SHARDS = 24
TOKEN_LIMIT = 512
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word spans and summarize each document's remaining text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document. Pass a ``ledger`` to scan incrementally.

    The base rules report whole matches, so an assignment's span starts at the variable name.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]
    scanned_df = SecretLedger(
        spark, ledger or make_unique_path(spark, "ledger"), rules
    ).scan(docs)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable, low-margin predictions."""
    docs = read(spark, data_dir, "documents")
    return identify_languages(docs, train_dictionaries(docs.where(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") != F.col("nearest_language")).alias("narrow_margin"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards whose row counts differ by at most one."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.octet_length(sanitized_text()).cast("long") + 8).alias("size"),
        F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into sequences of 4096 tokens."""
    chunks = build_token_chunks(read(spark, data_dir, "documents"))
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its position."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 512 tokens."""
    counts_df = count_tokens(
        read(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and count its offending sentences."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(
        docs, build_toxicity_model(spark, data_dir), threshold=0.3
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read(spark, data_dir, "documents")
    return NearDuplicateDetector(shingle_words=3, similarity=0.85).classes(docs)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality cutoffs calibrated to reject at most 5% of good documents per language."""
    docs = read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    stats_df = stored(with_text_statistics(docs).drop("text"))
    calibration = calibrate_cutoffs(
        stats_df, read(spark, data_dir, "labels"), stratum="lang"
    )
    evaluated_df = apply_cutoffs(stats_df, calibration, stratum="lang")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    labels = read(spark, data_dir, "labels").where(~held_out())
    return train_toxicity(read(spark, data_dir, "documents"), labels)


def build_token_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into chunks for sequence packing."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return tokenize_and_chunk(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH, by_word=True
    )


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RequestError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
