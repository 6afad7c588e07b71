"""Tests for license notice detection."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.licenses.alignment import MATCH, MISS, align
from tillbook.llm.licenses.templates import TEMPLATES, Template


def scan_notices(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [(name, coverage, text[start:end]) for name, coverage, start, end in matches]
        for _, text, matches in rows
    ]


def render_template(template: Template) -> str:
    return template.text.replace("{", "").replace("}", "").strip("\n./")


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(1)
    for _ in range(200):
        template = rng.choices("abc", k=9)
        text = rng.choices("abc", k=12)
        scores = {}
        for row, template_word in enumerate(template):
            for column, text_word in enumerate(text):
                diagonal_score = scores.get((row - 1, column - 1), 0) + (
                    MATCH if template_word == text_word else MISS
                )
                gap_score = (
                    max(
                        scores.get((row - 1, column), 0),
                        scores.get((row, column - 1), 0),
                    )
                    + MISS
                )
                scores[row, column] = max(0, diagonal_score, gap_score)
        assert align(template, text, 0, 12).score == max(scores.values())
    assert align("abc", "xxxxxabc", 0, 2).pairs == []


def test_detects_every_template_with_correct_offsets(spark):
    texts = [
        f"{random_text(30, 1)} 🙂\n{render_template(template)}.\n{random_text(30, 2)}"
        for template in TEMPLATES
    ]
    assert scan_notices(spark, texts) == [
        [(template.license, 1.0, render_template(template))] for template in TEMPLATES
    ]


def test_reports_coverage_of_edited_license_in_comment(spark):
    renamed_text = render_template(TEMPLATES[0]).replace(
        "AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE CLUB"
    )
    edited_text = renamed_text.replace("merge,", "merge, remix,")
    comment = (
        edited_text.replace("\n", "\n * ").replace('"Software"', "“Software”").lower()
    )
    ((actual,),) = scan_notices(spark, [f"/* {comment} */"])
    assert actual == ("MIT", pytest.approx(159 / 163), comment)


def test_similar_and_partial_notices_do_not_match(spark):
    texts = [
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.0",
        "Some rights reserved",
        render_template(TEMPLATES[0])[:300],
        "Released under the",
        "MIT License",
    ]
    assert scan_notices(spark, texts) == [[]] * len(texts)


def test_reports_every_notice_occurrence_in_long_text(spark):
    (matches,) = scan_notices(
        spark,
        [
            "All rights reserved. " * 500
            + random_text(40_000, 1)
            + " Licensed under CC BY-NC 4.0"
        ],
    )
    assert [name for name, _, _ in matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 500 + ["CC-BY-NC-4.0"]


def test_custom_templates_break_ties_by_id_and_require_min_length(spark):
    license_text = "Für Mitglieder frei verwendbar"
    assert scan_notices(
        spark,
        [license_text],
        templates=[Template("B", license_text), Template("A", license_text)],
    ) == [[("A", 1.0, license_text)]]
    with pytest.raises(ValueError, match="letters"):
        scan_notices(spark, [license_text], templates=[Template("C", "MIT")])


def test_edge_case_rows_are_preserved_with_no_matches(spark):
    scanned_df = scan_licenses(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    actual = scanned_df.select("doc_id", "text", "license_matches").collect()
    assert sort_rows(actual) == sort_rows((*row, []) for row in EDGE_CASE_ROWS)
