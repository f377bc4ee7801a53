"""Tests for license detection. All files and notices are synthetic."""

import pytest

from orderloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from orderloom.llm.licenses import UNRECOGNISED, LicenseMatcher, scan_licenses
from tests.llm.texts import make_documents, random_text
from tests.support import assert_same_rows

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
GPL_HEADER = """# Copyright 2020 Somebody. All rights reserved.
#
# This tool is free software; you can redistribute it and/or modify it under
# the terms of the GNU General Public License as published by the Free Software
# Foundation; either version 2 of the License, or any later version.

import os
"""


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher()


def files(spark, rows):
    return make_documents(spark, rows, "doc_id long, path string, text string")


def test_each_template_matches_itself(matcher):
    assert [matcher.best(text) for _, text in TEMPLATES] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (GPL_HEADER, "GPL-2.0"),
        ("// SPDX-License-Identifier: BSD-3-Clause\nint x;", "BSD-3-Clause"),
        ("Photos are licenced under CC BY-NC 4.0", "CC-BY-NC-4.0"),
        ("(c) 2021 Somebody. All Rights Reserved.", ALL_RIGHTS_RESERVED),
        ("You need a licence and permission to fish under the bridge.", None),
        ("Released under the Frobnitz License.", None),
        ("", None),
    ],
)
def test_matches_license_notice_variants(matcher, text, expected):
    assert (matcher.best(text) or [None])[0] == expected


def test_files_without_notice_inherit_from_nearest_license_file(spark):
    expected_by_file = {
        ("a/LICENSE", MIT): ("MIT", "license_file", None),
        ("a/src/deep/x.py", "print()"): ("MIT", "inherited", "a"),
        ("./a//y.py", None): ("MIT", "inherited", "a"),
        ("a/src/own.py", f"{random_text(1, 30_000)}\n{APACHE}"): (
            "Apache-2.0",
            "notice",
            None,
        ),
        ("a/vendor/COPYING.txt", GPL_HEADER): ("GPL-2.0", "license_file", None),
        ("a/vendor/LICENSE-APACHE", APACHE): ("Apache-2.0", "license_file", None),
        ("a/vendor/lib/z.c", ""): ("Apache-2.0 AND GPL-2.0", "inherited", "a/vendor"),
        ("a/vendored/license.py", "x"): ("MIT", "inherited", "a"),
        ("a/odd/licence", "Ask first."): (UNRECOGNISED, "license_file", None),
        ("a/odd/w.c", "x"): (UNRECOGNISED, "inherited", "a/odd"),
        ("ab/x.py", "x"): (None, None, None),
        ("", "x"): (None, None, None),
        (None, MIT): ("MIT", "notice", None),
    }
    rows = [*expected_by_file, ("a/odd/w.c", "x")]
    result = scan_licenses(files(spark, [(None, *row) for row in rows]))
    expected = [(path, *expected_by_file[path, text]) for path, text in rows]
    assert_same_rows(
        result.select("path", "license", "origin", "license_folder"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
