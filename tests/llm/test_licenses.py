"""Tests for detecting verbatim and modified licence notices embedded in synthetic text."""

import textwrap

import pytest

from ebbwatch.llm.license_templates import LicenseTemplate, build_standard_templates
from ebbwatch.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    generate_text,
    records,
)

TEMPLATES = build_standard_templates()
MIT = next(template.wording for template in TEMPLATES if template.license == "MIT")


def scan_texts(spark, *texts: str, **settings) -> list[dict]:
    results = records(scan_licenses(documents(spark, enumerate(texts)), **settings))
    return sorted(results, key=lambda row: row["doc_id"])


def test_detects_each_template_unambiguously_in_surrounding_text(spark):
    cases = [(template, n) for template in TEMPLATES for n in (0, 1, 7, 40, 300)]
    texts = [
        f"{generate_text(seed, n)}\n{textwrap.indent(textwrap.fill(template.wording, 60), ' * ')}\n"
        + generate_text(-seed, n)
        for seed, (template, n) in enumerate(cases)
    ]
    for row, (template, _) in zip(scan_texts(spark, *texts), cases, strict=True):
        (finding,) = row["findings"]
        assert row["licenses"] == [template.license] and finding["saved_bytes"] > 0
        assert finding["missing_words"] == finding["added_words"] == []


def test_compression_ranking_matches_exhaustive_comparison(spark):
    texts = [
        f"{generate_text(n, 20)} {template.wording.replace(' of ', ' off ', 1)} {TEMPLATES[-n].wording}"
        for n, template in enumerate(TEMPLATES)
    ]
    assert scan_texts(spark, *texts) == scan_texts(spark, *texts, min_saving=-100)


def test_reports_minor_wording_changes_and_rejects_material_ones(spark):
    # Synthetic notices with altered wording.
    reworded, *rejected = scan_texts(
        spark,
        MIT.replace("any person", "any lucky human"),
        MIT.replace("hereby granted", "hereby not granted"),
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 3.5.",
        "The MIT License is short. He lost his driving licence and all rights to a reserved seat.",
    )
    (finding,) = reworded["findings"]
    assert (finding["missing_words"], finding["added_words"]) == (
        ["person"],
        ["lucky", "human"],
    )
    assert not any(row["findings"] for row in rejected)


def test_ignores_negated_notices(spark):
    # Synthetic notices.
    actual = scan_texts(
        spark,
        "This file is NOT licensed under the MIT License.",
        "It can't be redistributed\nunder CC BY 4.0.",
        "No longer available under the ISC License, but under the MIT License.",
        "Believe it or not\nReleased under the MIT License.",
    )
    assert [row["licenses"] for row in actual] == [[], [], ["MIT"], ["MIT"]]


def test_reports_offsets_for_every_notice_in_long_text(spark):
    notices = ["ALL RIGHTS RESERVED", "under the terms of the MIT licence"] * 150
    text = generate_text(0, 50_000) + "".join(
        f" 🙂 {notice}. {generate_text(n, 9)}" for n, notice in enumerate(notices)
    )
    (row,) = scan_texts(spark, text)
    assert [
        text[finding["start"] : finding["end"]] for finding in row["findings"]
    ] == notices


def test_edge_cases_and_empty_input_have_no_findings(spark):
    actual = records(scan_licenses(documents(spark, EDGE_CASE_ROWS)))
    assert_rows_preserved(actual, EDGE_CASE_ROWS, "findings")
    assert all(row["licenses"] == row["findings"] == [] for row in actual)
    assert scan_texts(spark) == []


def test_custom_templates_require_a_cue_word(spark):
    custom_template = LicenseTemplate(
        "LicenseRef-House", "Used with permission of the Example Society"
    )
    (row,) = scan_texts(
        spark,
        "used with permission of the example society!",
        templates=[custom_template],
    )
    assert row["licenses"] == [custom_template.license]
    with pytest.raises(ValueError, match="cues"):
        scan_texts(
            spark, templates=[LicenseTemplate("LicenseRef-Free", "Do as you like")]
        )
