import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderlake.llm import queries
from orderlake.llm.corpus import read_table
from orderlake.llm.quality import (
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
    learn_references,
)
from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support.frames import collect_sorted_rows

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    langs = ["en", "de"] * 20
    texts = [generate_text(seed, 300, lang) for seed, lang in enumerate(langs)]
    spam = [generate_text(seed, 300).replace(" ", "### ") for seed in range(3)]
    return learn_references(
        create_documents_df(
            spark, [*texts, *spam, "unlabelled"], langs=[*langs, "en", "en", "en", None]
        )
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_references_contain_common_words_and_ignore_occasional_spam(references):
    assert [reference.lang for reference in references] == ["en", "de"]
    for reference in references:
        assert set(reference.words[:8]) == set(COMMON_WORDS[reference.lang])
        assert (
            reference.word_shares.sum() == pytest.approx(1)
            and reference.class_shares[-2:].sum() == 0
        )


def test_keeps_prose_and_rejects_low_quality_text_regardless_of_language_label(
    spark, references
):
    # Synthetic low-quality text: symbol spam, all caps, a keyword list, numbers only, and too short or repetitive prose.
    text = generate_text("new", 300)
    bad_texts = [
        text.replace(" ", "$$$ "),
        text.upper(),
        " ".join(
            word
            for word in text.split()
            if word.lower().strip(",.") not in COMMON_WORDS["en"]
        ),
        " ".join(str(7919 * n) for n in range(300)),
        generate_text("short", 49),
        f"{generate_text('again', 30)} " * 3,
    ]
    good_texts = [
        text,
        generate_text("just enough", 50),
        generate_text("new", 200, "de"),
        generate_text("figures", 80) + " 2024-01-31 123456789",
    ]
    rows = collect_records(
        assess_quality(
            create_documents_df(spark, [*good_texts, *bad_texts]), references
        )
    )
    assert [row["kept"] for row in rows] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert [row["reference_lang"] for row in rows[:4]] == ["en", "en", "de", "en"]


def test_measures_match_brute_force_on_edge_cases(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\n \na b \na b",
        "x x x x",
        "a b c a b",
        "c a b",
        "a|b <c> #",
        generate_text(1, 400_000),
    ]
    texts += [" ".join([*map(str, range(25)), *["x"] * n]) for n in (25, 26)]
    docs_df = create_documents_df(
        spark, texts * 2, [None] * (2 * len(texts))
    ).withColumn("kept", lit("own"))
    assessed_df = assess_quality(docs_df, references)
    assert collect_sorted_rows(assessed_df, *MEASURES) == sorted(
        [brute_force_measures(text or "") for text in texts] * 2
    )
    blank_rows = collect_sorted_rows(
        assessed_df.filter("n_words = 0"), "kept", "reference_lang", "word_distance"
    )
    assert set(blank_rows) == {(False, None, None)}


def test_unlabelled_corpus_yields_one_reference_and_empty_corpus_falls_back_to_base_rules(
    spark,
):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 200) for seed in range(5)], langs=[None] * 5
    )
    (reference,) = learn_references(docs_df, QualityRules(common_words=8))
    assert (reference.lang, set(reference.words)) == (None, set(COMMON_WORDS["en"]))
    assert (
        collect_sorted_rows(
            assess_quality(docs_df, [reference]), "kept", "reference_lang"
        )
        == [(True, None)] * 5
    )
    assert learn_references(create_documents_df(spark, [])) == []
    assert collect_sorted_rows(
        assess_quality(
            create_documents_df(spark, [generate_text(1, 60).upper(), None]), []
        ),
        "kept",
    ) == [(False,), (True,)]
    assert assess_quality(create_documents_df(spark, []), []).collect() == []


def test_sample_verdicts_match_held_out_labels(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = collect_records(
        verdicts_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    )
    for row in rows:
        assert tuple(row[name] for name in MEASURES) == brute_force_measures(
            row["text"]
        )
    label_matches = [
        row["kept"] == row["quality"]
        for row in rows
        if row["quality"] is not None and not row["base_failed"]
    ]
    assert np.mean(label_matches) > 0.98
