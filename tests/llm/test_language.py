"""Test cross-parsing against naive substring search, and language identification accuracy on held-out data."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tests.support import sample
from wakeline.llm import language
from wakeline.llm.queries import document_languages

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def reference_phrase_count(text, training_text):
    text, training_text = (
        " ".join(["", *raw_text.split(), ""]).encode()
        for raw_text in (text, training_text)
    )
    count = 0
    for start in range(0, len(text), language.WINDOW_BYTES):
        window = text[start : start + language.WINDOW_BYTES]
        while window:
            match_length = 1
            while (
                match_length < len(window)
                and window[: match_length + 1] in training_text
            ):
                match_length += 1
            window, count = window[match_length:], count + 1
    return count


def test_count_phrases_uses_longest_matches():
    rng = random.Random(0)
    samples = {
        lang: "".join(rng.choices(alphabet, k=400))
        for lang, alphabet in {"x": "ab ", "y": "abcé "}.items()
    }
    texts = [
        "",
        samples["x"],
        *("".join(rng.choices("aabbcéz  ", k=rng.randint(1, 1300))) for _ in range(40)),
    ]
    expected = [
        [
            reference_phrase_count(text, training_text)
            for training_text in samples.values()
        ]
        for text in texts
    ]
    assert (
        language.LanguageModel(samples).count_phrases(pa.array(texts)).tolist()
        == expected
    )


def test_identify_handles_ties_small_samples_and_language_switches():
    assert language.LanguageModel({"b": "same", "a": "same"}).identify(
        pa.array(["same"])
    )[0].to_pylist() == ["b"]
    model = language.LanguageModel(
        {"tiny": "e", "north": prose(0, 5000), "south": prose(0, 100, "south")}
    )
    texts = [
        prose(1, 30),
        prose(1, 30, "south"),
        prose(2, 500) + " " + prose(3, 2000, "south"),
    ]
    assert model.identify(pa.array(texts))[0].to_pylist() == ["north", "south", "south"]


def test_model_respects_size_limit():
    model = language.LanguageModel(
        {lang: prose(0, 5000, lang) for lang in SYLLABLES}, most_bytes=600_000
    )
    assert sum(parser.table.nbytes for parser in model.parsers) <= 600_000
    assert model.identify(pa.array([prose(1, 20, lang) for lang in SYLLABLES]))[
        0
    ].to_pylist() == list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, prose(doc_id, 80, lang), lang)
        for doc_id in range(10)
        for lang in SYLLABLES
    ]
    return language.train_language_model(
        documents(spark, [*rows, (1, "abc", None), (2, None, "mute")], DOCUMENT_SCHEMA)
    )


def test_edge_case_rows(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, prose(77, 9, "east").upper())])
    rows = language.identify_languages(docs_df, model).collect()
    predictions = {row.doc_id: (row.lang_pred, round(row.score)) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert {predictions[doc_id] for doc_id in (901, 902, 903, 904)} == {("und", 0)}
    assert {predictions[doc_id] for doc_id in (906, 908, 909, None)} == {("north", 1)}
    assert predictions[1] == ("east", 1)

    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == sum(row.score > 0.5 for row in rows)


def test_empty_tables(spark, model):
    assert language.identify_languages(documents(spark, []), model).collect() == []
    empty_model = language.train_language_model(documents(spark, [], DOCUMENT_SCHEMA))
    assert language.identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0.0)]


def test_held_out_accuracy(spark, small_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in sample(small_dir, "documents").to_pylist()
    }
    rows = document_languages(spark, small_dir).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in rows) >= 0.98 * len(rows) > 0
    )
