"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves the columns
of ``docs``, including any extra ones. Empty input produces empty output. Null or empty text is
never flagged as toxic, duplicate or contaminated, so it ends up as a single-token chunk.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.llm import jobs
from pressbox.llm.decontamination import drop_leaks
from pressbox.llm.frames import nest_columns, unnest_columns
from pressbox.llm.near_duplicates import NearDuplicateDetector
from pressbox.llm.packing import pack_chunks
from pressbox.llm.secret_scan import SecretLedger, redacted
from pressbox.llm.toxicity import score_toxicity
from pressbox.workspace import make_unique_path, materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.3 or more, using a model fit on the labelled documents."""
    scored = score_toxicity(
        nest_columns(docs, F.col("text")), jobs.build_toxicity_model(spark, sf_dir)
    )
    return unnest_columns(scored.where(~F.col("toxic")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose 5-word shingle sets have a similarity of 0.8 or more.

    Keeps the row with the smallest id in each cluster. Exact duplicate rows collapse to one.
    """
    return NearDuplicateDetector(shingle_words=5, similarity=0.8).drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a verbatim or edited benchmark item."""
    return drop_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` in affected rows. Other rows pass through unchanged."""
    scanned = SecretLedger(spark, make_unique_path(spark, "ledger")).scan(
        nest_columns(docs, F.col("text"))
    )
    text = F.col("text")
    redacted_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = (
        F.when(F.size("findings") > 0, redacted_row)
        .otherwise(F.col("row"))
        .alias("row")
    )
    redacted_docs = scanned.withColumn(
        "text", redacted(F.col("row.text"), F.col("findings"))
    )
    return unnest_columns(redacted_docs.select(row))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign them positions in 4096-token sequences."""
    chunks = jobs.build_token_chunks(docs).withColumn("ids_crc32", F.crc32("ids"))
    return pack_chunks(chunks, jobs.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs
