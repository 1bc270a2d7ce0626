"""Test license detection using synthetic notices with wording the classifier was not trained on."""

import pytest
from pyspark.sql.functions import lit

from orderlake.llm.corpus import read_table
from orderlake.llm.licenses import scan_licenses, train_license_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support.frames import get_physical_plan, collect_sorted_rows

UNSEEN_LICENSE_TEXTS = {
    "The code in this folder is licensed under the MIT licence.": "mit",
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software\nand "
    "associated documentation files, to deal in it freely.": "mit",
    "Our tools are distributed under the Apache License 2.0.": "apache",
    "You may share this under the terms of the GNU General Public License v3 or later.": "gpl",
    "This library is released under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "Server code is licensed under the GNU Affero General Public License.": "agpl",
    "Photos are available under CC BY 4.0.": "cc-by",
    "All articles: CC BY-SA 3.0 license.": "cc-by-sa",
    "Content licensed under CC BY-NC 2.0.": "cc-by-nc",
    "// SPDX-License-Identifier: BSD-2-Clause": "bsd",
    "Copyright 2031 Example Widgets. All rights reserved.": "proprietary",
    "He lectured at MIT for many years.": "unknown",
    "Wir fahren mit der Bahn.": "unknown",
    "Restart Apache after the update.": "unknown",
    "A fishing license costs little.": "unknown",
    "Released under the Lighthouse License.": "unknown",
}
SAMPLE_LINES = {
    "GNU General Public License": "gpl",
    "All rights reserved": "proprietary",
    "CC BY-NC": "cc-by-nc",
    "MIT License": "mit",
    "Apache License": "apache",
}


@pytest.fixture(scope="module")
def model(spark, sample_folder):
    return train_license_model(read_table(spark, sample_folder, "documents"))


def test_classifies_unseen_notices_and_leaves_incidental_mentions_unknown(spark, model):
    texts = [
        f"{generate_text(1, 24)}\n{notice}\n\n{generate_text(2, 24)}"
        for notice in UNSEEN_LICENSE_TEXTS
    ]
    rows = collect_records(scan_licenses(create_documents_df(spark, texts), model))
    assert (
        dict(zip(UNSEEN_LICENSE_TEXTS, (row["license"] for row in rows)))
        == UNSEEN_LICENSE_TEXTS
    )
    confirmed = [
        finding for row in rows for finding in row["findings"] if finding["confirmed"]
    ]
    assert {finding["paragraph"] for finding in confirmed} == {1}
    assert sum(finding["probability"] for finding in confirmed) / len(confirmed) > 0.9


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    (row,) = collect_records(
        scan_licenses(
            create_documents_df(spark, ["Licensed under the Mozilla License."]), model
        )
    )
    assert row["license"] == "unknown"
    assert [
        (finding["family"], finding["confirmed"]) for finding in row["findings"]
    ] == [("mpl", False)]


def test_detects_all_licenses_in_paragraph_and_ignores_nested_matches(spark, model):
    notices = {
        "Licensed under the MIT License or the Apache License, Version 2.0, at your option.": [
            "apache",
            "mit",
        ],
        "Licensed under the Mozilla Public License, the GNU GPL or the BSD License.": [
            "bsd",
            "gpl",
            "mpl",
        ],
        "Code is released under the ISC License, and text under CC BY-SA 4.0.": [
            "cc-by-sa",
            "isc",
        ],
        "Licensed under the GNU Lesser General Public License, version 2.": ["lgpl"],
        "Bilder mit Text: licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    }
    rows = collect_records(
        scan_licenses(create_documents_df(spark, list(notices)), model)
    )
    assert dict(zip(notices, (row["licenses"] for row in rows))) == notices


def test_license_grant_takes_precedence_over_all_rights_reserved(spark, model):
    header = "Copyright Example Widgets. All rights reserved. Use of this code is governed by a BSD-style license."
    (row,) = collect_records(scan_licenses(create_documents_df(spark, [header]), model))
    assert (row["license"], row["licenses"]) == ("bsd", ["bsd", "proprietary"])


def test_handles_edge_case_rows_and_multiple_licenses(spark, model):
    multi_license_text = f"Released under the MIT License.\n{generate_text(1, 120_000)}\nLicensed under CC BY-ND 4.0."
    texts = [
        *EDGE_CASE_TEXTS,
        multi_license_text,
        multi_license_text,
        "All rights reserved.",
    ]
    docs_df = create_documents_df(spark, texts, [None] * len(texts)).withColumns(
        {"findings": lit(1), "grams": lit(1)}
    )
    actual = collect_sorted_rows(scan_licenses(docs_df, model), "licenses")
    assert actual == [([],)] * len(EDGE_CASE_TEXTS) + [(["cc-by-nd", "mit"],)] * 2 + [
        (["proprietary"],)
    ]


def test_training_and_scanning_handle_empty_input(spark):
    assert (
        scan_licenses(
            create_documents_df(spark, []),
            train_license_model(create_documents_df(spark, [])),
        ).collect()
        == []
    )


def test_detects_all_notices_in_larger_sample_without_python_udfs_or_shuffle(
    spark, data_root, model, capsys
):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    scanned_df = scan_licenses(docs_df, model)
    assert not any(
        node in get_physical_plan(scanned_df, capsys)
        for node in ("Python", "Arrow", "Pandas", "RDD", "Exchange")
    )
    for row in collect_records(scanned_df):
        assert row["licenses"] == sorted(
            family for line, family in SAMPLE_LINES.items() if line in row["text"]
        )
