"""Test text statistics against a brute-force reference and cutoffs against their risk bounds."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from pressbox.llm import jobs
from pressbox.llm.distributions import binomial_cdf
from pressbox.llm.quality_rules import apply_cutoffs, calibrate_cutoffs
from pressbox.llm.sql import get_job_sql
from pressbox.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_colliding_columns_preserved,
    generate_edge_case_texts,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    text,
    add_colliding_columns,
    split_words,
)
from tests.support.frames import assert_rows_equal, create_df, run_query, read_records

SIGNALS_SCHEMA = (
    "doc_id long, site string, base_failed boolean, signals map<string, double>"
)


def statistics(doc_text: str | None) -> tuple:
    words = split_words(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in doc_text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, base_failed


def test_statistics_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "a\n", " \n"], k=n)) for n in range(120)]
    texts += [
        *generate_edge_case_texts()[:100],
        "ha " * 8,
        "ha " * 9,
        text(generate_words(1, 9000) * 2),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    stats_df = with_text_statistics(
        add_colliding_columns(create_documents_df(spark, rows), "words", "n_words")
    )
    assert_no_python_udfs(stats_df)
    actual = stats_df.toArrow()
    expected = [(doc_id, *statistics(doc_text)) for doc_id, doc_text in rows]
    assert_rows_equal(
        actual.select(["doc_id", *COUNT_COLUMNS, "base_failed"]), expected
    )
    assert all(
        0 <= ratio <= 1
        for signals in actual["signals"].to_pylist()
        for _, ratio in signals
    )
    assert_colliding_columns_preserved(actual.to_pylist())


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 86), (3, 10), (10, 10), (21, 600), (70, 2000), (400, 2000)]
    p = Fraction(1, 20)
    expected = [
        sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    cases_df = create_df(spark, "k long, n long", [*cases, (5 * 10**7, 10**9)])
    actual = [
        row[0]
        for row in cases_df.select(binomial_cdf(F.col("k"), F.col("n"), 0.05)).collect()
    ]
    assert actual[:-1] == pytest.approx(list(map(float, expected)), rel=1e-8)
    assert actual[-1] == pytest.approx(0.5, abs=1e-3)


def test_calibration_selects_strictest_valid_cutoff_per_stratum(spark, many_tasks):
    rng, rows, labels = random.Random(6), [], []
    # Good documents from site "odd" have higher noise scores; "few" has too few samples to calibrate.
    for site, count in [("usual", 6000), ("odd", 500), (None, 300), ("few", 40)]:
        max_good_noise = 0.7 if site == "odd" else 0.3
        for i in range(count):
            is_good = i % 5 > 0
            noise = rng.uniform(0, max_good_noise) if is_good else rng.uniform(0.4, 1)
            labels.append((len(rows), int(is_good)))
            rows.append(
                (len(rows), site, False, {"noise": noise, "useless": rng.random()})
            )
    edge_case_rows = [
        (None, "few", False, {"noise": 0.1}),
        (-1, "usual", True, {"noise": 0.0}),
    ]
    signals_df = create_df(
        spark, SIGNALS_SCHEMA, [*rows, *rows[-1:] * 500, *edge_case_rows]
    )
    labels_df = create_df(
        spark, "doc_id long, quality int", [*labels, (None, 1), (1, None), (2, 0)]
    )
    calibration_df = calibrate_cutoffs(signals_df, labels_df, "site").cache()

    by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert by_stratum.keys() == {"usual", "odd", None}
    assert (
        by_stratum["usual"].rung == by_stratum[None].rung == 0 < by_stratum["odd"].rung
    )
    assert (
        0.3 < by_stratum["usual"].cutoffs["noise"] < 0.42
        and "useless" not in by_stratum[None].cutoffs
    )
    assert 1 - by_stratum["odd"].cutoffs["noise"] / 0.7 <= 0.05
    assert all(row.p_value <= 0.05 / 4 for row in by_stratum.values())

    result_df = apply_cutoffs(
        add_colliding_columns(signals_df, "kept", "cutoffs"), calibration_df, "site"
    )
    assert_no_python_udfs(result_df)
    for row in (result_rows := result_df.collect()):
        exceeds_cutoff = (
            row.site in by_stratum
            and row.signals["noise"] > by_stratum[row.site].cutoffs["noise"]
        )
        assert row.failed_rules == ["noise"] * exceeds_cutoff
        assert row.kept == (not exceeds_cutoff and not row.base_failed)
    assert len(result_rows) == len(rows) + 502
    assert_colliding_columns_preserved(result_rows)
    calibration_df.unpersist()


def test_job_matches_reference_sql_and_keeps_high_quality_documents(spark, small_dir):
    result = jobs.quality_rules(spark, small_dir).toArrow()
    base_stats = result.drop_columns(["kept", "failed_rules"])
    assert_rows_equal(base_stats, run_query(small_dir, get_job_sql("quality_rules")))
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_records(small_dir, "labels")
    }
    base_passed_rows = [row for row in result.to_pylist() if not row["base_failed"]]
    confusion_matrix = Counter(
        (quality_labels.get(row["doc_id"]), row["kept"]) for row in base_passed_rows
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
