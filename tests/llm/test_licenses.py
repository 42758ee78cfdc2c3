"""Tests for license detection. All repositories, files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest

from cabstand.llm.license_templates import TEMPLATES
from cabstand.llm.licenses import ALL_RIGHTS_RESERVED, UNRECOGNISED, scan_licenses
from cabstand.session import create_local_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_tuples


def files(spark, rows):
    return create_local_df(spark, rows, "repo string, path string, text string")


def as_comment(text):
    lines = textwrap.wrap(" ".join(text.split()), 76)
    return "".join(
        f"# {line}\n"
        for line in ["Copyright (c) 2019 Ada Example. All rights reserved.", "", *lines]
    )


def test_detects_every_template_in_headers_and_license_files(spark):
    texts = [
        (name, text)
        for name, variants in TEMPLATES.items()
        for text in (*variants, f"SPDX-License-Identifier: {name}")
    ]
    rows = [
        (name, f"{n}/code.py", as_comment(text) + generate_text(200, n))
        for n, (name, text) in enumerate(texts)
    ]
    rows += [
        (name, f"{n}/LICENSE.txt", as_comment(text).replace("# ", ""))
        for n, (name, text) in enumerate(texts)
    ]
    assert (
        collect_tuples(scan_licenses(files(spark, rows)).filter("NOT license <=> repo"))
        == []
    )


def test_files_inherit_from_nearest_license_file_in_same_repo(spark):
    mit = TEMPLATES["MIT"][-1]
    gpl = TEMPLATES["GPL-3.0"][0]
    cases = [
        (("r", "LICENSE", mit), ("MIT", "LICENSE", "license_file")),
        (("r", "a/b/c/deep.py", None), ("MIT", "LICENSE", "inherited")),
        (("r", "a/b/c/deep.py", None), ("MIT", "LICENSE", "inherited")),
        (
            ("r", "a/own.py", generate_text(50_000, 1) + "\nAll rights reserved."),
            (ALL_RIGHTS_RESERVED, "a/own.py", "header"),
        ),
        (
            ("r", "a/license.py", "check the licence of the software"),
            ("MIT", "LICENSE", "inherited"),
        ),
        (("r", "lib/COPYING", gpl), ("GPL-3.0", "lib/COPYING", "license_file")),
        (("r", "lib/LICENCE.md", gpl), ("GPL-3.0", "lib/LICENCE.md", "license_file")),
        (("r", "./lib//x/y.c", ""), ("GPL-3.0", "lib/COPYING", "inherited")),
        (("r", "library/z.c", ""), ("MIT", "LICENSE", "inherited")),
        (("r", "odd/LICENSE", None), (UNRECOGNISED, "odd/LICENSE", "license_file")),
        (("r", "odd/z.c", ""), (UNRECOGNISED, "odd/LICENSE", "inherited")),
        (("other", "lib/y.c", ""), (None, None, None)),
        ((None, "COPYING", gpl), ("GPL-3.0", "COPYING", "license_file")),
        ((None, None, None), ("GPL-3.0", "COPYING", "inherited")),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(files(spark, [row for row, _ in cases]))
    ).drop("cosine")
    assert Counter(collect_tuples(result_df)) == Counter(
        (*row[:2], *expected) for row, expected in cases
    )


def test_cosine_similarity_uses_tf_idf_vectors(spark):
    (row,) = scan_licenses(
        files(spark, [("r", "LICENSE", "free free use")]), {"X": ["free use"]}, 0.1
    ).collect()
    known_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    repeated_tf = 1 + math.log(2)
    norm_product = math.hypot(
        repeated_tf * known_idf, known_idf, known_idf, unseen_idf
    ) * math.hypot(known_idf, known_idf, known_idf)
    assert row.cosine == pytest.approx((repeated_tf + 2) * known_idf**2 / norm_product)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
