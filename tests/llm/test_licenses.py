"""Tests for license detection."""

import random
from collections import Counter

import numpy as np
import pytest

from barrelhouse.llm.license_texts import TEMPLATES
from barrelhouse.llm.licenses import scan_licenses, winnow
from barrelhouse.llm.queries import license_matches
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    with_ids,
    edge_case_rows,
    random_words,
    read_sample_rows,
    text,
)
from tests.support import row_multiset, get_explain_output, collect_tuples

SAMPLE_NOTICES = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "under the MIT License": "MIT",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Apache License, Version 2.0": "Apache-2.0",
}


def test_winnow_selects_minimum_hash_per_window():
    hashes = random.Random(1).choices(range(9), k=200)
    expected = {
        min(range(start, start + 4), key=lambda i: (hashes[i], -i))
        for start in range(197)
    }
    assert winnow(np.array(hashes), 4).tolist() == sorted(expected)


def test_each_template_matches_only_its_own_license(spark):
    cases = [
        (name, template.strip())
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    prefix = f"😀 {text(1, 30)}\n"
    rows = with_ids([f"{prefix}{template}\n{text(2, 30)}" for _, template in cases])
    result = scan_licenses(
        documents(spark, rows + edge_case_rows(), "license", "start")
    )
    assert row_multiset(result.drop("matched_words")) == Counter(
        (doc_id, name, 1.0, len(prefix), len(prefix) + len(template.rstrip("./")))
        for doc_id, (name, template) in enumerate(cases)
    )


def test_coverage_of_edited_and_partial_copies(spark):
    words = random_words(1, 100)
    variants = [
        words[:50] + random_words(2, 12) + words[55:],
        apply_random_edits(words, 3, 8),
        words[:79],
        words[20:],
    ]
    docs = documents(
        spark, with_ids([" * ".join(variant).title() for variant in variants])
    )
    result = scan_licenses(docs, {"own": [" ".join(words)]})
    coverage_by_id = dict(collect_tuples(result.select("doc_id", "coverage")))
    assert coverage_by_id == {0: 0.95, 1: pytest.approx(0.96, abs=0.04), 3: 0.8}


def test_reports_every_occurrence_including_duplicate_rows(spark):
    rows = [
        (None, "All rights reserved. " * 2000),
        *[(1, "under the MIT License, CC BY 4.0")] * 2,
    ]
    assert row_multiset(
        scan_licenses(documents(spark, rows)).select("doc_id", "license")
    ) == {
        (None, "LicenseRef-All-Rights-Reserved"): 2000,
        (1, "MIT"): 2,
        (1, "CC-BY-4.0"): 2,
    }


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), {"short": ["MIT"]})


def test_sample_report_includes_every_verbatim_notice(spark, sample):
    report = license_matches(spark, str(sample))
    rows = read_sample_rows(sample)
    matches = set(collect_tuples(report.select("doc_id", "license")))
    verbatim = {
        (row["doc_id"], name)
        for row in rows
        for notice, name in SAMPLE_NOTICES.items()
        if notice in row["text"]
    }
    lowercase_texts = {row["doc_id"]: row["text"].lower() for row in rows}
    candidate_ids = {
        doc_id
        for doc_id, content in lowercase_texts.items()
        if "licen" in content or "rights" in content
    }
    assert (
        verbatim
        and verbatim <= matches
        and {doc_id for doc_id, _ in matches} <= candidate_ids
    )
    assert "Exchange" not in get_explain_output(report)
