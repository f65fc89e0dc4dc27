"""Tests for licence scanning on synthetic directory trees. Copyright holders are fictional."""

from __future__ import annotations

import math
import textwrap
from pathlib import Path

import numpy as np
import pytest

from tests.llm import corpora
from tests.sessions import get_query_plan
from wellpanel.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from wellpanel.llm.licences import scan_licences

FILES_SCHEMA = "path string, text string"
LICENCE_TEXTS = dict(reversed(standard_templates()))
MIT_FILE = f"MIT License\n\nCopyright (c) 2020 Ada Quill\n\n{LICENCE_TEXTS['MIT']}\n\nNo warranty."
GPL_FILE = (
    "   GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nPreamble\n\n"
    + "text " * 900
)


def make_source_file(notice: str) -> str:
    header = textwrap.indent(textwrap.fill(notice, 60), "# ")
    return f"# Copyright 2021 Example Ltd.\n#\n{header}\n\nimport os\n"


def test_files_use_own_notice_or_inherit_nearest_licence_file(spark, any_scale):
    direct, inherited = "file", "directory"
    trailing_notice = "code\n" * 300_000 + "Released under the ISC License."
    cases = [
        ("a/LICENSE", MIT_FILE, "MIT", direct, "a/LICENSE"),
        ("a/src/deep/x.py", "print()", "MIT", inherited, "a/LICENSE"),
        ("a/vendor/COPYING.txt", GPL_FILE, "GPL-2.0", direct, "a/vendor/COPYING.txt"),
        ("a/vendor/lib/y.c", None, "GPL-2.0", inherited, "a/vendor/COPYING.txt"),
        ("a/vendored/y.c", "", "MIT", inherited, "a/LICENSE"),
        (
            "a/src/z.py",
            make_source_file(LICENCE_TEXTS["Apache-2.0"]),
            "Apache-2.0",
            direct,
            "a/src/z.py",
        ),
        (
            "a/src/LICENSE",
            "Ask us for a licence to fish here.",
            "MIT",
            inherited,
            "a/LICENSE",
        ),
        ("ab/x.py", "print()", None, None, None),
        (
            "ab/license.py",
            "SPDX-License-Identifier: ISC",
            "ISC",
            direct,
            "ab/license.py",
        ),
        ("b/late.c", trailing_notice, "ISC", direct, "b/late.c"),
        (
            "b/closed.c",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            direct,
            "b/closed.c",
        ),
        ("c/LICENSE-B", "Licensed under the MIT License", "MIT", direct, "c/LICENSE-B"),
        ("c/LICENSE-A", "SPDX-License-Identifier: ISC", "ISC", direct, "c/LICENSE-A"),
        *[("c/tie.c", "copy", "ISC", inherited, "c/LICENSE-A")] * 100,
        (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", direct, None),
        (None, None, None, None, None),
    ]
    files = spark.createDataFrame([case[:2] for case in cases], FILES_SCHEMA)
    rows = scan_licences(
        corpora.with_conflicting_columns(files, "licence", "notice")
    ).collect()
    corpora.assert_conflicting_columns_preserved(rows)
    actual = [
        (row.path, row.licence, row.licence_from, row.licence_path) for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        ((case[0], *case[2:]) for case in cases), key=repr
    )


def test_distinguishes_all_standard_templates_in_source_headers(spark):
    headers = [
        (licence, make_source_file(template))
        for licence, template in standard_templates()
    ]
    headers.append(
        ("BSD-3-Clause", "All rights reserved.\n\n" + LICENCE_TEXTS["BSD-3-Clause"])
    )
    rows = scan_licences(spark.createDataFrame(headers, FILES_SCHEMA)).collect()
    assert [row.licence for row in rows] == [row.path for row in rows]


def test_detects_notice_without_trigger_keywords(spark):
    legal_code = (
        Path(__file__).with_name("data").joinpath("CC0-1.0.txt").read_text("utf-8")
    )
    files = [
        ("a/LICENSE", legal_code),
        ("a/x.py", ""),
        ("b/y.py", make_source_file("CC0 1.0 Universal")),
    ]
    rows = scan_licences(
        spark.createDataFrame([("LICENSE", MIT_FILE), *files], FILES_SCHEMA)
    ).collect()
    assert {row.path: (row.licence, row.licence_path) for row in rows} == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/LICENSE": ("CC0-1.0", "a/LICENSE"),
        "a/x.py": ("CC0-1.0", "a/LICENSE"),
        "b/y.py": ("CC0-1.0", "b/y.py"),
    }


def test_custom_templates_match_without_trigger_keywords(spark):
    # These licence texts are synthetic.
    templates = [
        ("A", "Share it as you like"),
        ("B", "Úsalo según quieras"),
        ("C", "7.5 12"),
    ]
    files = spark.createDataFrame(
        [(name, make_source_file(text)) for name, text in templates], FILES_SCHEMA
    )
    rows = scan_licences(files, templates=templates).collect()
    assert {row.path: row.licence for row in rows} == {"A": "A", "B": "B", "C": "C"}


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates = [("A", "licence a"), ("B", "licence b")]
    files = spark.createDataFrame(
        [("LICENSE", "Licence a a"), ("src/x", "")], FILES_SCHEMA
    )
    rare_weight = 1 + math.log(2)
    # Vector terms: "licence", "a", "licence a", and the out-of-vocabulary "a a" (file only).
    template = [1, rare_weight, rare_weight, 0]
    notice = [1, rare_weight * rare_weight, rare_weight, 1]
    cosine = np.dot(template, notice) / math.hypot(*template) / math.hypot(*notice)
    rows = scan_licences(files, templates=templates).collect()
    assert [(row.licence, row.similarity) for row in rows] == [
        ("A", pytest.approx(cosine))
    ] * 2


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    scanned = scan_licences(
        spark.range(0).selectExpr("string(id) AS path", "string(id) AS text")
    )
    assert scanned.collect() == []
    assert not any(
        word in get_query_plan(scanned) for word in ("Python", "Arrow", "Pandas")
    )
