"""Tests for cross-parsing and the language identification built on it."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import get_bytes_and_offsets
from tablewright.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    build_parser,
    count_phrases,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tablewright.llm.queries import predict_languages
from tests.helpers import to_sorted_rows, table
from tests.llm.corpus import index_by_id, documents, make_random_text, read_sample_table

DOCS = "doc_id long, text string, lang string"
# Alphabets of three synthetic test languages.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "αβγδε東京"}


def brute_force_phrase_count(text: str, sample: str) -> int:
    n_phrases = 0
    for start in range(0, len(text), WINDOW_BYTES):
        remaining = text[start : start + WINDOW_BYTES]
        while remaining:
            match_length = max(
                n for n in range(len(remaining) + 1) if remaining[:n] in sample
            )
            n_phrases, remaining = n_phrases + 1, remaining[max(1, match_length) :]
    return n_phrases


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_random_text(i, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(20)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (1, "123", "ee"),
        (2, make_random_text(2, 50), None),
        rows[0],
    ]
    return fit_language_model(table(spark, DOCS, *rows, *edge_case_rows))


@settings(max_examples=60, deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_brute_force(sample, texts):
    texts = [*texts, texts[0] * 20, sample]
    counts = count_phrases(
        *get_bytes_and_offsets(pa.array(texts)), [build_parser(sample.encode())]
    )
    assert counts[:, 0].tolist() == [
        brute_force_phrase_count(text, sample) for text in texts
    ]


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == list(ALPHABETS)


def test_duplicates_do_not_dominate_training_sample(spark):
    texts = [make_random_text(1, 40, alphabet) for alphabet in ("abc", "def", "ghi")]
    rows = [(0, text, "zz") for text in texts] * 50 + [
        (0, make_random_text(2, 40, "xyz"), "aa")
    ]
    model = fit_language_model(table(spark, DOCS, *rows), sample_chars=2_000)
    predictions = identify_languages(documents(spark, *texts), model).collect()
    assert [(row.lang_pred, round(row.score)) for row in predictions] == [("zz", 1)] * 3


def test_prediction_uses_full_text(spark, model):
    texts = [
        make_random_text(99, 30, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    texts.append(
        make_random_text(1, 5_000, ALPHABETS["aa"])
        + f" {make_random_text(2, 500, ALPHABETS['bb'])}" * 1_000
    )
    predictions = index_by_id(
        identify_languages(documents(spark, *texts), model).drop("text")
    )
    assert [predictions[i]["lang_pred"] for i in range(4)] == ["aa", "bb", "cc", "bb"]
    assert all(0.99 < row["score"] <= 1 for row in predictions.values())


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    valid_text = make_random_text(5, 20, ALPHABETS["aa"])
    docs_df = documents(spark, None, "", " 12, 3! 🙂", "жжж щщщ", valid_text)
    predictions = index_by_id(identify_languages(docs_df, model))
    assert [
        (predictions[i]["lang_pred"], predictions[i]["score"]) for i in range(3)
    ] == [("und", 0)] * 3
    assert predictions[3]["lang_pred"] in ALPHABETS
    assert to_sorted_rows(drop_unidentified(docs_df, model)) == [(4, valid_text)]


@pytest.mark.parametrize("languages", [["aa"], ["aa", "bb"]])
def test_drops_long_texts_in_unknown_script(spark, languages):
    sample_sizes = {"aa": 900, "bb": 100}
    samples = {
        lang: make_random_text(1, sample_sizes[lang], ALPHABETS[lang])
        for lang in languages
    }
    model = LanguageModel(spark, samples)
    known_text = make_random_text(2, 200, ALPHABETS["aa"])
    unknown_text = make_random_text(3, 2_000, "жзиклмн")
    docs_df = documents(
        spark,
        unknown_text,
        "東京は晴れです。" * 900,
        known_text,
        f"{known_text} {unknown_text[:200]}",
    )
    predictions = index_by_id(identify_languages(docs_df, model))
    assert all(
        predictions[i]["lang_pred"] in languages and predictions[i]["score"] == 0
        for i in (0, 1)
    )
    assert index_by_id(drop_unidentified(docs_df, model)).keys() == {2, 3}


def test_handles_ties_duplicates_and_column_collisions(spark):
    tied_model = LanguageModel(spark, {"yy": "same words", "xx": "same words"})
    docs_df = table(
        spark, "doc_id long, text string, score string", *[(None, "words", "old")] * 2
    )
    result_df = identify_languages(docs_df, tied_model).select(
        "doc_id", "lang_pred", "score"
    )
    assert to_sorted_rows(result_df) == [(None, "xx", 0.5)] * 2


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, DOCS))
    docs_df = documents(spark, "words")
    assert to_sorted_rows(identify_languages(docs_df, empty_model)) == [
        (0, "words", "und", 0.0)
    ]
    assert drop_unidentified(docs_df, empty_model).count() == 1
    assert identify_languages(documents(spark), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = index_by_id(predict_languages(spark, sample_dir))
    docs = read_sample_table(sample_dir, "documents")
    assert len(predictions) == len(docs)
    held_out = [
        doc for doc in docs.to_pylist() if predictions[doc["doc_id"]]["held_out"]
    ]
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.98 * len(held_out) > 250
