"""Detect benchmark contamination in training documents, including edited or reworded copies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.distributions import array_sum
from pressbox.llm.frames import (
    DOCUMENT_KEY,
    with_udf_fields,
    apply_block_udf,
    nest_columns,
    document_key,
    join_documents,
    select_keyed_texts,
    lookup_texts,
    unnest_columns,
)
from pressbox.llm.tasks import alignment
from pressbox.llm.tasks.alignment import MATCH, BITMAP_HASH_BITS
from pressbox.workspace import stored

# An n-gram is rare if its document frequency is at most this count or this fraction of the corpus.
RARE_TEXTS, RARE_SHARE = 20, 1e-5
# A common n-gram is template text if it appears in more than this many distinct items.
TEMPLATE_ITEMS = 20
# Score thresholds in matching words: the minimum (capped at the whole item) and always sufficient.
FEWEST_WORDS, ENOUGH_WORDS = 7, 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (item_id, text).

    Matching ignores case and punctuation. Item n-grams of length ``seed_words`` locate candidate
    passages, and Smith-Waterman alignment gives each a ``score``: 2 per matching word, -1 per
    substitution, deletion or insertion. ``similarity`` is the score relative to an exact copy's. A
    match needs ``min_similarity`` and the score of 7 matching words, or else the score of 13.
    ``start`` and ``end`` are the best match's word offsets in the document; ties go to the first.

    Seeds are not filtered by document frequency alone, so one intact seed is enough to find a
    copy. Alignment is skipped only when a passage cannot reach the required score.

    Common boilerplate shared by many items, such as an instruction, is *template* text and does not
    count as a leak. In items with at least 7 non-template words, it is excluded from scoring and
    seeding. Items with fewer are seeded and scored on their full text.

    Null or empty texts and items shorter than a seed never match. Duplicate rows in either table
    are deduplicated; distinct items with identical text each produce a row.
    """
    return _find_matches(docs, benchmark, seed_words, min_similarity).drop("variant")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Drop documents flagged by :func:`find_leaks`, leaving all other rows unchanged."""
    leaked_keys = (
        _find_matches(docs, benchmark, seed_words, min_similarity)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    nested_docs = nest_columns(docs, *document_key())
    return unnest_columns(join_documents(nested_docs, stored(leaked_keys), "left_anti"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, seed_words: int, min_similarity: float
) -> DataFrame:
    if seed_words < 1 or not 0 < min_similarity <= 1:
        raise RequestError(
            "A seed needs a word, and min_similarity must lie between 0 and 1."
        )
    items = _prepare_benchmark_items(benchmark, seed_words)
    ngrams = items.select(
        "item", "wording", F.posexplode("seeds").alias("offset", "seed")
    )
    hits = _candidate_ngrams(docs, ngrams, seed_words)
    flagged_ngrams = stored(
        _flag_template_ngrams(ngrams, hits, max(RARE_TEXTS, RARE_SHARE * docs.count()))
    )
    targets = stored(
        _build_alignment_targets(
            items, flagged_ngrams.where("in_template"), seed_words, min_similarity
        )
    )
    seeds = flagged_ngrams.join(targets, "item").where(
        "scores_whole OR NOT in_template"
    )
    target = F.struct("item_id", "words", "points", "needs", "origins")
    candidates = stored(
        hits.join(stored(seeds.select("item", "offset", "seed")), "seed")
        .groupBy(*DOCUMENT_KEY, "item")
        .agg(F.collect_set(F.col("position") - F.col("offset")).alias("origins"))
        .join(targets, "item")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_list(target).alias("candidates"))
    )
    schema = "array<struct<score long, start long, end long>>"
    alignments = apply_block_udf(
        alignment.align_candidates, schema, F.col("text"), F.col("candidates")
    )
    return (
        lookup_texts(candidates, docs)
        .withColumn("found", alignments)
        .select(*DOCUMENT_KEY, F.inline(F.arrays_zip("candidates", "found")))
        .where("found.score > 0")
        .select(
            *DOCUMENT_KEY,
            "candidates.item_id",
            "found.*",
            (F.col("found.score") / array_sum(F.col("candidates.points"))).alias(
                "similarity"
            ),
        )
    )


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    tokenize = partial(alignment.describe_items, seed_words=seed_words)
    texts = benchmark.select("item_id", "text").distinct()
    return stored(
        with_udf_fields(texts, tokenize, "words array<long>, seeds array<long>").select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            "words",
            "seeds",
            F.xxhash64("words").alias("wording"),
        )
    )


def _candidate_ngrams(docs: DataFrame, ngrams: DataFrame, seed_words: int) -> DataFrame:
    """Prefilter document n-grams with a fixed-size bitmap of item n-grams (no false negatives)."""
    bitmap = (
        ngrams.groupBy(
            F.expr(f"shiftright(seed, 6) & {2**BITMAP_HASH_BITS // 64 - 1}").alias(
                "cell"
            )
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    cells, bits = (column.to_numpy() for column in bitmap.columns)
    scan = partial(
        alignment.screened_seeds, seed_words=seed_words, cells=cells, bits=bits
    )
    schema = "doc_id long, variant long, seed long, position long"
    return stored(select_keyed_texts(docs).mapInArrow(scan, schema))


def _flag_template_ngrams(
    ngrams: DataFrame, hits: DataFrame, rare_threshold: float
) -> DataFrame:
    """Return the item n-grams found in any document, with an ``in_template`` flag."""
    doc_freq = hits.groupBy("seed").agg(F.count_distinct("variant").alias("n_texts"))
    item_freq = ngrams.groupBy("seed").agg(F.count_distinct("wording").alias("n_items"))
    in_template = (F.col("n_texts") > rare_threshold) & (
        F.col("n_items") > TEMPLATE_ITEMS
    )
    return ngrams.join(item_freq.join(doc_freq, "seed"), "seed").select(
        "item", "offset", "seed", in_template.alias("in_template")
    )


def _build_alignment_targets(
    items: DataFrame, template_ngrams: DataFrame, seed_words: int, min_similarity: float
) -> DataFrame:
    """Compute each item's per-word scores (``points``) and minimum match score (``needs``).

    ``scores_whole`` is true unless the item has both template text and enough non-template words.
    """
    positions = F.sequence("offset", F.col("offset") + seed_words - 1)
    templates = template_ngrams.groupBy("item").agg(
        F.array_distinct(F.flatten(F.collect_list(positions))).alias("template")
    )
    template = F.when(
        F.size("words") - F.size("template") >= FEWEST_WORDS, F.col("template")
    )
    word_scores = F.transform(
        "words", lambda _, i: F.when(F.array_contains(template, i), 0).otherwise(MATCH)
    )
    max_score = array_sum(F.col("points"))
    threshold = F.greatest(max_score * min_similarity, F.lit(MATCH * FEWEST_WORDS))
    min_score = F.ceil(F.least(threshold, max_score, F.lit(MATCH * ENOUGH_WORDS)))
    return (
        items.join(templates, "item", "left")
        .withColumn("scores_whole", template.isNull())
        .select("item", "item_id", "words", "scores_whole", word_scores.alias("points"))
        .withColumn("needs", min_score)
    )
