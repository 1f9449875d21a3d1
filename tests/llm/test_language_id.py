"""Test language identification on held-out texts."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from pressbox.llm import jobs
from pressbox.llm.language_id import identify_languages, train_dictionaries
from tests.llm.corpus import (
    SYLLABLES,
    assert_colliding_columns_preserved,
    write_input_tables,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    text,
    add_colliding_columns,
)
from tests.support.frames import create_df, read_records

# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES[:10],
    "bb": SYLLABLES[10:],
    "cc": "да не ко ми ру ст во".split(),
}


def generate_language_text(lang: str, seed: object, length: int = 60) -> str:
    return text(generate_words((lang, seed), length, SYLLABLES_BY_LANGUAGE[lang]))


def test_identifies_language_of_held_out_documents(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(small_dir, "documents")
    }
    rows = jobs.language_id(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) >= 0.98


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark):
    examples = [
        (lang, generate_language_text(lang, seed))
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(40)
    ]
    examples += [
        (None, generate_language_text("aa", "x")),
        ("dd", None),
        ("dd", "12 34"),
        *examples[:1] * 500,
    ]
    train_df = create_df(spark, "lang string, text string", examples)
    dictionaries = train_dictionaries(train_df, dictionary_bytes=8000)
    assert {lang: len(raw) for lang, raw in dictionaries.items()} == dict.fromkeys(
        SYLLABLES_BY_LANGUAGE, 8000
    )
    assert dictionaries == train_dictionaries(
        train_df.repartition(3), dictionary_bytes=8000
    )

    texts = [
        generate_language_text("aa", "new"),
        generate_language_text("bb", "new").upper(),
        generate_language_text("cc", "new"),
        "12 + 34 = 46!",
    ]
    texts += [
        f"{generate_language_text('aa', 1, 300)} {generate_language_text('bb', 2, 20_000)}",
        "ελληνικά που κανείς δεν έμαθε",
    ]
    docs = add_colliding_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_documents()]),
        "score",
    )
    rows = identify_languages(docs, dictionaries).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert [rows_by_id[n].language for n in range(6)] == [
        "aa",
        "bb",
        "cc",
        "und",
        "bb",
        "und",
    ]
    assert (
        rows_by_id[5].nearest_language in SYLLABLES_BY_LANGUAGE
        and rows_by_id[5].score < rows_by_id[0].score
    )
    assert {
        (rows_by_id[n].nearest_language, rows_by_id[n].score)
        for n in (3, 900, 901, 902)
    } == {("und", 0)}
    assert len(rows) == len(texts) + len(make_edge_case_documents())
    assert_colliding_columns_preserved(rows)


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    def get_lang(doc_id: int) -> str:
        return "bb" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "aa"

    input_dir = write_input_tables(
        tmp_path,
        [(n, generate_language_text(get_lang(n), n), get_lang(n)) for n in range(30)],
    )
    assert (
        jobs.language_id(spark, input_dir).where(F.col("lang_pred") != "aa").isEmpty()
    )
