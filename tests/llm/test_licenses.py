"""Test license detection on small synthetic file trees."""

import math
import textwrap
from collections import Counter

import pytest

from evenbooks.llm import licenses
from evenbooks.llm.license_templates import standard_templates
from evenbooks.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows, collect_row_counts, make_df
from tests.llm.corpus import with_colliding_columns


def files(spark, rows):
    return with_colliding_columns(
        make_df(spark, "doc_id long, path string, text string", rows)
    )


def test_prefers_inline_notice_then_nearest_license_file(spark):
    gpl_notice = (
        "This work is licensed under the GNU General Public License, version {}."
    )
    cases = [
        ("p/LICENSE", "Released under the MIT licence", "MIT", "p/LICENSE"),
        ("p/a.py", "print(1)", "MIT", "p/LICENSE"),
        ("p/a.py", "print(1)", "MIT", "p/LICENSE"),
        ("/p//x/./y/z/b.py", None, "MIT", "p/LICENSE"),
        (
            "p/license.py",
            "The fishing license is in the right pocket.",
            "MIT",
            "p/LICENSE",
        ),
        ("p/v/COPYING.txt", gpl_notice.format(2), "GPL-2.0", "p/v/COPYING.txt"),
        ("p/v/deep/c.c", "", "GPL-2.0", "p/v/COPYING.txt"),
        ("p/v/d.c", "int x;\n" * 30_000 + gpl_notice.format(3), "GPL-3.0", "p/v/d.c"),
        (
            "p/vv/e.md",
            "Some words. Licensed under CC BY-NC 4.0. More words.",
            "CC-BY-NC-4.0",
            "p/vv/e.md",
        ),
        ("p/vv/f.md", "words", "MIT", "p/LICENSE"),
        (
            "p/odd/LICENSE",
            "Ask the author before any use.",
            "NOASSERTION",
            "p/odd/LICENSE",
        ),
        ("p/odd/g.py", "x", "NOASSERTION", "p/odd/LICENSE"),
        (
            "two/LICENSE-A",
            "SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            "two/LICENSE-A",
        ),
        ("two/LICENSE-B", "SPDX-License-Identifier: ISC", "ISC", "two/LICENSE-B"),
        ("two/h.rs", "x", "ISC", "two/LICENSE-B"),
        ("q/i.py", "This work is licensed under the Frobnicator Terms.", None, None),
        ("", "x", None, None),
        (None, "All rights reserved.", "LicenseRef-All-Rights-Reserved", None),
        (None, "x", None, None),
    ]
    result_df = scan_licenses(
        files(spark, [(None, path, text) for path, text, _, _ in cases])
    )
    assert_same_rows(
        collect_row_counts(result_df, "path", "license", "license_path"),
        Counter((row[0], *row[2:]) for row in cases),
    )


def test_detects_standard_templates_in_header_comments(spark):
    def make_source_file(text: str) -> str:
        wrapped = textwrap.wrap(text, 100 if len(text) < 120 else 72)
        lines = ["Copyright 2020 Some Body. All rights reserved.", "", *wrapped]
        return "".join(f" * {line}\n" for line in lines) + "int main() {}"

    templates = [
        row for row in standard_templates(spark).collect() if len(row.text) > 25
    ]
    result_df = scan_licenses(
        files(
            spark,
            [
                (n, f"{n}.c", make_source_file(row.text))
                for n, row in enumerate(templates)
            ],
        )
    )
    assert_same_rows(
        collect_row_counts(result_df, "doc_id", "license"),
        Counter(enumerate(row.license for row in templates)),
    )


def test_license_file_title_takes_precedence_over_bundled_licenses(spark):
    mit_text = max(
        (
            row.text
            for row in standard_templates(spark).collect()
            if row.license == "MIT"
        ),
        key=len,
    )
    apache_text = f"\n   Apache License\r\n   Version 2.0, January 2004\n{'Terms. ' * 20}\n{mit_text}"
    cases = [
        ("a/LICENSE", apache_text, "Apache-2.0"),
        ("b/notes.txt", apache_text, "MIT"),
        (
            "c/COPYING",
            "GNU GENERAL PUBLIC LICENSE\n=====\n\nVersion 1, February 1989\nTerms.",
            "GPL-1.0",
        ),
        (
            "d/LICENSE",
            "MOZILLA PUBLIC LICENSE\nVersion 1.1\nTerms. All Rights Reserved.",
            "MPL-1.1",
        ),
        ("e/LICENSE", f"Some Project\nVersion 2\n{mit_text}", "MIT"),
        ("f/LICENSE", "", "NOASSERTION"),
        ("g/LICENSE", None, "NOASSERTION"),
    ]
    result_df = scan_licenses(
        files(spark, [(None, path, text) for path, text, _ in cases])
    )
    assert_same_rows(
        collect_row_counts(result_df, "path", "license"),
        Counter((path, license_id) for path, _, license_id in cases),
    )


def test_uses_cosine_similarity_and_inherits_root_license(spark):
    templates_df = make_df(
        spark,
        "license string, text string",
        [("A", "alpha beta"), ("B", "gamma"), (None, "alpha")],
    )
    results = scan_licenses(
        files(spark, [(1, "LICENSE", "alpha beta delta"), (2, "a/b", "")]), templates_df
    ).collect()
    # All terms have the same IDF, and the file's five terms include the template's three.
    assert [row.similarity for row in results] == pytest.approx([(3 / 5) ** 0.5] * 2)
    assert {row.doc_id: (row.license, row.origin) for row in results} == {
        1: ("A", "own"),
        2: ("A", "inherited"),
    }


def test_detects_mid_sentence_notices_without_false_positives(spark):
    mit_notice = "This source code is licensed under the MIT license found in the{}LICENSE file in the root directory."
    filler = "the quick brown fox jumps over seven lazy dogs near an old mill"
    cases = [
        (mit_notice.format(" "), "MIT"),
        (mit_notice.format("\n * "), "MIT"),
        (
            "This project is licensed under the MIT License - see the LICENSE file for details.",
            "MIT",
        ),
        ("Photo by Jane Doe, licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (f"{filler} (CC BY-NC-SA 4.0) {filler}", "CC-BY-NC-SA-4.0"),
        (
            f"{filler}, licensed under the Apache License, Version 2.0, {filler}",
            "Apache-2.0",
        ),
        (
            f"# {filler} under the GNU Lesser General Public License,\n# version 2.1, {filler}",
            "LGPL-2.1",
        ),
        ("The old king gave up all rights to the throne and left.", None),
        (
            "She wrote software at the MIT media lab before she got her driving license.",
            None,
        ),
        ("He gave a talk about the Python Software Foundation last spring.", None),
        (
            "This project is licensed under the Frobnicator License - see the LICENSE file for details.",
            None,
        ),
        ("License", None),
    ]
    rows = [(n, f"p/{n}.txt", text) for n, (text, _) in enumerate(cases)]
    result_df = scan_licenses(
        files(spark, [*rows, (-1, "p/LICENSE", "ISC License")])
    ).filter("doc_id >= 0")
    expected = [
        (n, license_id or "ISC", "own" if license_id else "inherited")
        for n, (_, license_id) in enumerate(cases)
    ]
    assert_same_rows(
        collect_row_counts(result_df, "doc_id", "license", "origin"), Counter(expected)
    )


def test_idf_downweights_common_terms(spark):
    templates_df = make_df(spark, "license string, text string", [("A", "alpha beta")])
    rows = [
        (0, "LICENSE", "alpha beta delta"),
        *[(n, None, "delta delta") for n in range(1, 9)],
    ]
    result = (
        scan_licenses(files(spark, rows), templates_df).filter("doc_id = 0").first()
    )
    # Four terms occur in only one of the nine files. "delta" occurs in all of them, so its IDF is 1.
    rare_idf = 1 + math.log(10 / 2)
    assert result.similarity == pytest.approx(
        rare_idf * (3 / (4 * rare_idf**2 + 1)) ** 0.5, abs=1e-6
    )


def test_counts_terms_only_for_passages_that_can_affect_result(spark, monkeypatch):
    counted_words = set()
    original_rarities = licenses._rarities

    def spy_rarities(texts_df, *args):
        counted_words.update(word for row in texts_df.collect() for word in row.words)
        return original_rarities(texts_df, *args)

    monkeypatch.setattr(licenses, "_rarities", spy_rarities)
    rows = [
        (
            1,
            "a/LICENSE",
            "Walruses doze.\n" * 30 + "Released under the MIT License.\nWalruses swim.",
        ),
        (
            2,
            "b/notes",
            "All rights reserved. Seven herons wade past an old mill, licensed under the ISC License, too.",
        ),
    ]
    assert collect_row_counts(
        scan_licenses(files(spark, rows)), "license", "similarity"
    ) == {("MIT", 1.0): 1, ("ISC", 1.0): 1}
    assert "herons" in counted_words and "walruses" not in counted_words


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(files(spark, [])).collect() == []
