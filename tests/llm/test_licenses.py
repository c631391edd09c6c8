"""Tests that licenses are detected at any position and that size-based pruning drops no matches."""

from __future__ import annotations

import random
import textwrap
from itertools import combinations, pairwise

import pytest

from tablegate.llm import license_templates as wording
from tablegate.llm.licenses import TemplateIndex, scan_licenses
from tests.helpers import collect_sorted
from tests.llm.corpus import documents, generate_text


def test_every_template_matches_its_own_license():
    templates = list(wording.standard_templates())
    index = TemplateIndex(templates, 80)
    for template in templates:
        text = f"{generate_text(1, 30)}.\n{template.text}\n{generate_text(2, 30)}."
        assert [
            (m.license, m.dice, text[m.start : m.stop]) for m in index.scan(text)
        ] == [(template.license, 1, template.text)]


def test_detects_notices_regardless_of_formatting_and_position(spark):
    reworded = wording.MIT.replace("THE AUTHORS", "THE WRITERS").replace(
        "sublicense", "sublicence"
    )
    comment = textwrap.indent(textwrap.fill(reworded, 50), " * ")
    texts = [
        f"/*\n{comment}\n */\nint main() {{}}",
        f"{generate_text(1, 60_000)}. LICENCED UNDER CC BY-NC 4.0!!\n{generate_text(2, 50)}. Released under the MIT License.",
        "This work is licensed under the\nGNU General Public License, version 3.",
        "This work is licensed under the Moon License. All the rights are reserved seats.",
        "",
        None,
    ]
    rows = [*enumerate(texts), (None, "(c) 2020. All rights reserved."), (5, None)]
    assert collect_sorted(
        scan_licenses(documents(spark, rows)), "doc_id", "licenses", "category"
    ) == [
        (None, ("All-Rights-Reserved",), "proprietary"),
        (0, ("MIT",), "permissive"),
        (1, ("CC-BY-NC-4.0", "MIT"), "restricted"),
        (2, ("GPL-3.0",), "copyleft"),
        *((doc_id, (), None) for doc_id in (3, 4, 5, 5)),
    ]


def test_pruned_scan_matches_brute_force():
    rng, n_matches = random.Random(0), 0

    def generate_line(max_words: int) -> str:
        return " ".join(rng.choices("abcd", k=rng.randint(1, max_words)))

    templates = [
        wording.Template(str(i), "permissive", f"a {generate_line(14)}")
        for i in range(12)
    ]
    index = TemplateIndex(templates, 70)
    for _ in range(100):
        text, candidates = "\n".join(generate_line(5) for _ in range(7)), []
        bigrams = [*pairwise(text.split()), None]
        for first, last in combinations(range(len(bigrams)), 2):
            for template in templates:
                a = set(bigrams[first:last])
                b = set(pairwise(template.text.split()))
                if 200 * len(a & b) >= 70 * (len(a) + len(b)):
                    dice = 2 * len(a & b) / (len(a) + len(b))
                    is_maximal = not {bigrams[first - 1], bigrams[last]} & b
                    candidates.append(
                        (
                            -dice * len(a & b),
                            last - first,
                            2 * first,
                            template.license,
                            dice,
                            is_maximal,
                        )
                    )
        maximal_windows, expected = (
            sorted(window for window in candidates if window[-1]),
            [],
        )
        assert not candidates or maximal_windows[0][0] == min(candidates)[0]
        for _, n_bigrams, start, name, dice, _ in maximal_windows:
            stop = start + 2 * n_bigrams + 1
            if all(stop <= other[0] or other[1] <= start for other in expected):
                expected.append((start, stop, name, dice))
        assert [
            (m.start, m.stop, m.license, m.dice) for m in index.scan(text)
        ] == sorted(expected)
        n_matches += len(expected)
    assert n_matches > 100


def test_scans_thousands_of_repeated_lines_without_truncation():
    index = TemplateIndex(wording.standard_templates(), 80)
    notice = "All rights reserved.\n"
    filler = "Click here.\n" * 20_000
    assert [match.start for match in index.scan(notice * 20_000)] == [
        *range(0, 20_000 * len(notice), len(notice))
    ]
    assert index.scan(f"{filler}{wording.MIT}\n{filler}") == [
        ("MIT", "permissive", 1, len(filler), len(filler) + len(wording.MIT))
    ]


def test_license_name_must_be_inside_matched_span():
    index = TemplateIndex(
        [wording.Template("X", "permissive", "a b c d e f g h i j x y", "x y")], 80
    )
    assert (
        index.scan("x y. k l m n o p q r. a b c d e f g h i j. k l m n o p q r. x y")
        == []
    )
    assert index.scan("a b c d e f g h i j x\ny") == [("X", "permissive", 1, 0, 23)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Copyright 2020 Acme Inc, all rights reserved.", ["All-Rights-Reserved"]),
        (
            "This project is licensed under the MIT License - see the LICENSE file for details.",
            ["MIT"],
        ),
        (
            "Photo by a friend, released under CC BY-SA 4.0, via an archive",
            ["CC-BY-SA-4.0"],
        ),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later AND ISC)\nHARVARD OR MIT",
            ["GPL-2.0", "ISC"],
        ),
    ],
)
def test_detects_notices_in_sentences_and_spdx_expressions(text, expected):
    assert [
        match.license
        for match in TemplateIndex(wording.standard_templates(), 80).scan(text)
    ] == expected


def test_detects_truncated_or_reworded_long_licenses_and_ignores_quoted_licenses():
    templates = list(wording.standard_templates())
    index = TemplateIndex(templates, 80)
    long_templates = [template for template in templates if len(template.text) > 5000]
    assert len(long_templates) == 13
    for template in long_templates:
        reworded = " ".join(
            "other" if n % 100 == 50 else word
            for n, word in enumerate(template.text.split())
        )
        for text in (
            template.text.partition("END OF TERMS AND CONDITIONS")[0],
            reworded,
        ):
            assert [
                match.license for match in index.scan(f"{generate_text(1, 50)} {text}")
            ] == [template.license]
