import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlake.errors import TrainingDataError
from orderlake.llm import queries
from orderlake.llm.arrays import lengths_to_offsets
from orderlake.llm.corpus import read_table
from orderlake.llm.language import identify_languages, learn_languages, viterbi
from orderlake.llm.quality import learn_references
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support.frames import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    langs = ["en", "de", "ru"] * 10 + ["en"]
    texts = [generate_text(seed, 200, lang) for seed, lang in enumerate(langs)]
    return learn_languages(
        create_documents_df(
            spark, [*texts, "unlabelled", None, "123"], langs=[*langs, None, "xx", "yy"]
        )
    )


def get_spans(row):
    return [tuple(span.values()) for span in row["spans"]]


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(-5, 0)] * 3), max_size=5),
        min_size=1,
        max_size=4,
    )
)
def test_viterbi_finds_optimal_path_for_each_sequence(sequences):
    def score_path(rows, path):
        return sum(row[state] for row, state in zip(rows, path)) - 3 * sum(
            a != b for a, b in zip(path, path[1:])
        )

    offsets = lengths_to_offsets(np.array([len(rows) for rows in sequences]))
    scores = np.array([row for rows in sequences for row in rows], np.float32).reshape(
        -1, 3
    )
    for rows, path in zip(
        sequences, np.split(viterbi(scores, offsets, 3), offsets[1:-1])
    ):
        assert score_path(rows, path) == max(
            score_path(rows, candidate)
            for candidate in product(range(3), repeat=len(rows))
        )


def test_model_learns_only_labels_with_alphabetic_text(model):
    assert model.languages == ("en", "de", "ru")


@pytest.mark.parametrize("learn", [learn_languages, learn_references])
def test_training_raises_when_max_languages_is_exceeded(spark, learn):
    docs_df = create_documents_df(
        spark, ["one", "zwei", "три"], langs=["en", "de", "ru"]
    )
    with pytest.raises(TrainingDataError, match="more than 2 values"):
        learn(docs_df, max_languages=2)


def test_spans_split_on_language_switch_but_not_on_single_loanword(spark, model):
    texts = [
        f"{generate_text('a', 60)} {generate_text('b', 24, 'de')} {generate_text('c', 12, 'ru')}",
        f"{generate_text('a', 20)} schöpfung {generate_text('b', 20)}",
        f"{generate_text('a', 12)} 日本語 のテキスト",
    ]
    mixed_row, loanword_row, unseen_script_row = collect_records(
        identify_languages(create_documents_df(spark, texts, langs=["ru"] * 3), model)
    )
    assert get_spans(mixed_row) == [("en", 0, 60), ("de", 60, 84), ("ru", 84, 96)]
    assert mixed_row["lang_pred"] == "en" and 0.5 < mixed_row["score"] < 0.7
    assert (get_spans(loanword_row), loanword_row["score"]) == (
        [("en", 0, 41)],
        pytest.approx(1),
    )
    assert get_spans(unseen_script_row) == [("en", 0, 12), ("und", 12, 14)]


def test_only_text_without_letters_is_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 -- 456",
        "日本語",
        generate_text("long", 50_000, "de"),
        generate_text("long", 50_000, "de"),
    ]
    docs_df = create_documents_df(spark, texts, [None] * len(texts)).withColumn(
        "score", lit("own")
    )
    rows_by_text = {
        row["text"]: row for row in collect_records(identify_languages(docs_df, model))
    }
    for text, row in rows_by_text.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert row["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter and bool(row["spans"]) == has_letter
    assert (
        rows_by_text["日本語"]["lang_pred"],
        rows_by_text["日本語"]["score"],
        rows_by_text[texts[-1]]["lang_pred"],
    ) == ("en", 0, "de")


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = learn_languages(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    rows = collect_records(
        queries.language_predictions(spark, sample_dir).join(
            read_table(spark, sample_dir, "documents"), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
