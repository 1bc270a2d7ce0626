from pyspark.sql.functions import length, lit

import corpus_pipeline
from orderlake.llm.corpus import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    create_documents_df,
    generate_text,
    collect_records,
)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    passage = generate_text("passage", 55)
    mixed_parts = [generate_text("mixed", 50, lang) for lang in ("en", "de", "ru")]
    texts = {
        doc_id: generate_text(doc_id, 150, ("en", "de", "ru")[doc_id % 3])
        for doc_id in range(30)
    }
    # Synthetic cases: symbol spam, mixed-language text, an exact duplicate, a near duplicate, and two sharing a passage.
    texts |= {
        30: texts[0].replace(" ", "%%% "),
        33: " ".join(mixed_parts),
        36: texts[3],
        39: replace_words(texts[6], 100),
    }
    texts |= {
        42: f"{generate_text('a', 80)} {passage}",
        45: f"{passage} {generate_text('b', 80)}",
        None: generate_text("no id", 90),
    }
    rows = [*texts.items(), (9, texts[9]), *enumerate(EDGE_CASE_TEXTS, 100)]
    langs = [
        None if doc_id is None else ("en", "de", "ru")[doc_id % 3] for doc_id, _ in rows
    ]
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], langs
    )
    extra_columns = {
        name: lit("own") for name in ("kept", "score", "document", "n_spans")
    }
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )

    input_dtypes = docs_df.dtypes
    dropped_ids = {}
    remaining_ids = {doc_id for doc_id, _ in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        rows_by_id = {row["doc_id"]: row for row in collect_records(docs_df)}
        dropped_ids[name], remaining_ids = remaining_ids - rows_by_id.keys(), set(
            rows_by_id
        )
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids == {
        "quality_rules": {30, *range(100, 100 + len(EDGE_CASE_TEXTS))},
        "language_id": {33},
        "near_dedup": {36, 39},
        "suffix_dedup": set(),
    }
    texts |= {42: f"{generate_text('a', 80)} ", 45: f" {generate_text('b', 80)}"}
    assert docs_df.count() == len(rows_by_id)
    for doc_id, row in rows_by_id.items():
        assert (row["text"], row["n_chars"], row["kept"]) == (
            texts[doc_id],
            len(texts[doc_id]),
            "own",
        )
    assert {
        row["doc_id"]
        for row in collect_records(
            corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
        )
    } == remaining_ids


def test_pipeline_handles_empty_corpus_and_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "target"))
    assert packed_df.collect() == [] and {"ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "target")).dtypes
        == packed_df.dtypes
    )
