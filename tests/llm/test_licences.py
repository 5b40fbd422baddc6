"""Test the licence classifier on synthetic documents with wording not seen in training."""

import re

import pytest

from roadcast.llm import queries
from roadcast.llm.licences import scan_licences, train_licence_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_extra_columns,
    make_df,
    read_parquet_rows,
)

HELD_OUT = {
    "Our tool is offered under the Apache License 2.0, see below.": ["apache"],
    "All the code here comes under the MIT licence.": ["mit"],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    'documentation files (the "Software"), to deal in the Software.': ["mit"],
    "You may share this under the GNU General Public License as published by the Foundation.": [
        "gpl"
    ],
    "This library is covered under the GNU Lesser General Public License.": ["lgpl"],
    "The server is provided under the GNU Affero General Public License v3.": ["agpl"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "Photo by a reader, used under CC BY 2.0.": ["cc-by"],
    "Text is shared under CC BY-SA 4.0; more terms may apply.": ["cc-by-sa"],
    "These notes are shared under CC BY-NC 4.0.": ["cc-by-nc"],
    "© 1999 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Intro.\nCode under the MIT License.\r\nPictures under CC BY-ND 4.0.\n\nBye": [
        "cc-by-nd",
        "mit",
    ],
    "Licensed under the Frobnicator Community License.": [],
    "The cyclist had no license and the general public was upset.": [],
    "An Apache helicopter flew over MIT.": [],
    "We reserved all of the tables, and it is our right to do so.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_classifies_held_out_texts(spark, model):
    result_df = scan_licences(make_df(spark, list(enumerate(HELD_OUT))), model)
    assert dict(result_df.select("text", "licences").collect()) == HELD_OUT


def test_prediction_requires_template_confirmation(spark, model):
    docs_df = make_df(
        spark,
        [(1, "Hello.\nPermission is hereby granted, free of charge, to any person")],
    )
    row = scan_licences(docs_df, model).first()
    assert [
        (notice.paragraph, notice.family, notice.confirmed) for notice in row.notices
    ] == [(1, "mit", False)]
    assert row.licences == []


def test_handles_edge_cases_without_python_workers(spark, model):
    notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (None, notice),
        (1, "filler " * 200_000 + notice),
    ]
    result_df = scan_licences(
        make_df(spark, rows).selectExpr("*", "1 AS notices", "2 AS licences"), model
    )
    expected = [(doc_id, ["mit"] * (notice in (text or ""))) for doc_id, text in rows]
    assert_rows_equal(result_df.select("doc_id", "licences"), expected)
    assert preserves_extra_columns(result_df)
    assert not re.search(
        "EvalPython|InPandas|InArrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert scan_licences(make_df(spark, []), model).count() == 0


def test_licence_notices_query_matches_keyword_search(spark, sample_tables):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT Lic",
        "proprietary": "rights reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(family for family, keyword in keywords.items() if keyword in text)
            or "unknown",
        )
        for doc_id, text in read_parquet_rows(
            sample_tables, "documents", "doc_id", "text"
        )
    ]
    assert {licence for _, licence in expected} >= keywords.keys()
    assert_rows_equal(
        queries.licence_notices(spark, sample_tables).select("doc_id", "licence"),
        expected,
    )
