"""Text quality counts and ratios, computed with built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.llm.distributions import array_sum
from pressbox.llm.frames import nest_columns, let, unnest_columns, sanitized_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Words up to this length are common in prose but absent from keyword lists.
SHORT_WORD_LENGTH = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add document-level text statistics without a shuffle.

    n_words, word_chars: words delimited by ASCII whitespace, and their total code points.
    n_symbols: characters in ``#*$%&|<>``.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words covered by an 8-gram that occurs more than once in the text.
    base_failed: true if there are fewer than 20 words, or over 30% are in repeated 8-grams.
    signals: a map of ratios from 0 to 1, where higher values indicate lower quality.

    Null or empty text gets 0 for every metric and fails. Rows are processed independently.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = nest_columns(docs, sanitized_text().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_matching_chars(text, SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            _has_duplicate_window_hash(words), _count_repeated_words(words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
        "n_non_letters": _count_matching_chars(text, r"[^\p{L}\p{M}\s]+"),
        "n_long_words": F.size(
            F.filter(words, lambda word: F.length(word) > SHORT_WORD_LENGTH)
        ),
    }
    counts_df = tokenized_df.select(
        "row", *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    ratio_columns = {
        "symbols": ("n_symbols", "word_chars"),
        "capitals": ("n_capitals", "word_chars"),
        "non_letters": ("n_non_letters", "word_chars"),
        "long_words": ("n_long_words", "n_words"),
        "repeated_words": ("n_repeat_words", "n_words"),
        "repeated_lines": ("n_dup_lines", "n_lines"),
    }
    ratios = (
        F.col(numerator) / F.greatest(denominator, F.lit(1))
        for numerator, denominator in ratio_columns.values()
    )
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return unnest_columns(
        counts_df,
        *COUNT_COLUMNS,
        F.expr(fail_condition).alias("base_failed"),
        F.map_from_arrays(F.lit(list(ratio_columns)), F.array(*ratios)).alias(
            "signals"
        ),
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash. This prefilter lets most texts skip the sort."""

    def double_window(hashes: Column, width: Column) -> Column:
        n_windows = F.size(hashes) - width
        halves = F.slice(hashes, 1, n_windows), F.slice(hashes, width + 1, n_windows)
        return F.zip_with(
            *halves, lambda a, b: a.bitwiseXOR(F.call_function("shiftleft", b, width))
        )

    widths = F.lit([2**power for power in range(REPEAT_WINDOW.bit_length() - 1)])
    has_duplicates = F.aggregate(
        widths,
        F.transform(words, lambda word: F.xxhash64(word)),
        double_window,
        lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes),
    )
    return F.when(F.size(words) > REPEAT_WINDOW, has_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows exactly, sorting to make duplicates adjacent."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1),
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda window, i: (window["words"] == F.get(sorted_windows, i - 1)["words"])
            | (window["words"] == F.get(sorted_windows, i + 1)["words"]),
        )

    def count_newly_covered_words(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )

    starts = F.sort_array(let(F.sort_array(windows), find_duplicates)["start"])
    return array_sum(let(starts, count_newly_covered_words))
