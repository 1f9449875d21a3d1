"""Language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.frames import with_udf_fields, sanitized_text
from pressbox.llm.tasks.compression import LanguageDetector, normalize_texts
from pressbox.workspace import stored

# Capped because every task loads all dictionaries and compresses each text with each of them.
MAX_LANGUAGES = 512
# Dictionaries are built from many short excerpts so that no single document dominates.
EXCERPT_CHARS = 256


def train_dictionaries(
    train_df: DataFrame, dictionary_bytes: int = 2**17
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary per ``lang``, most frequent language first.

    Each holds up to ``dictionary_bytes`` of excerpts from a random sample of that language's
    texts, which bounds the training data used. Rows with a null language or no letters are
    ignored, and duplicate texts count once. Sampling depends only on the text content.
    """
    texts = train_df.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    text_hash = F.xxhash64("text")
    lang_counts = stored(
        texts.groupBy("lang").agg(F.approx_count_distinct(text_hash).alias("n"))
    )
    n_languages = lang_counts.count()
    if n_languages > MAX_LANGUAGES:
        raise RequestError(
            f"There are {n_languages} languages; {MAX_LANGUAGES} can be compared."
        )

    max_offset = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0))
    excerpt = F.substr(
        "text", F.pmod(text_hash, max_offset + 1) + 1, F.lit(EXCERPT_CHARS)
    )
    # Estimate each text's rank in hash order within its language, without sorting.
    expected_rank = F.shiftrightunsigned(text_hash, 11) / 2.0**53 * F.col("n")
    sample_size = 2 * dictionary_bytes // EXCERPT_CHARS + 32
    sample = (
        texts.join(F.broadcast(lang_counts), "lang")
        .where(expected_rank < sample_size)
        .select(expected_rank.alias("place"), "lang", "n", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(2 * sample_size * n_languages)
        .toArrow()
        .sort_by([("n", "descending"), ("lang", "ascending")])
    )
    excerpts = defaultdict(list)
    for lang, text in zip(
        sample["lang"].to_pylist(), normalize_texts(sample["excerpt"]), strict=True
    ):
        excerpts[lang].append(b" " + text)
    return {
        lang: b"".join(parts)[:dictionary_bytes] for lang, parts in excerpts.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.04
) -> DataFrame:
    """Add document-level language predictions in a single pass, without a shuffle.

    nearest_language: the language with the smallest compressed size; ties go to the first.
    margin: the relative reduction in compressed size over the second-best language.
    language: the nearest language, or ``und`` if the margin is below ``min_margin``.
    score: the nearest language's normalized weight, from 0 to 1; smaller sizes weigh more.

    The result is ``und`` with margin and score 0 if the text is null or has no letters, or if
    ``dictionaries`` is empty. Predictions use only the text column.
    """
    schema = "language string, nearest_language string, margin double, score double"
    return with_udf_fields(
        docs, LanguageDetector(dict(dictionaries), min_margin), schema
    )
