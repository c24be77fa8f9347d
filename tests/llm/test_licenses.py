"""Tests for license detection."""

import re

import pytest

from playhead.llm.jobs import license_report
from playhead.llm.licenses.rules import built_in_rules
from playhead.llm.licenses.scan import Match, Scanner, scan_licenses, resolve_overlaps
from tests.llm.support import documents, ascii_lower, read_input_rows
from tests.support import collect_sorted_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Permission is hereby granted, free of charge,\n * to any person obtaining a copy": [
        "mit"
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "see http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public Licence v3": ["agpl-3.0"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or (at your option) any later version.": [
        "lgpl-2.1-or-later"
    ],
    "GPLv2 with the Classpath exception": ["gpl-2.0", "classpath-exception-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
    "Mozilla Public License, v. 2.0": ["mpl-2.0"],
    "the 3-Clause BSD License": ["bsd-3-clause"],
    "© 2020. TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
    "This is no longer released under the MIT License.": ["none"],
    "Wir fahren mit dem Zug; submit license forms to the general public.": [],
}


@pytest.fixture(scope="module")
def scanner():
    return Scanner(built_in_rules())


def test_job_reports_all_base_phrase_matches(spark, sample_dir):
    expected = []
    for row in read_input_rows(sample_dir):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        labels_by_position = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = ",".join(sorted(set(labels_by_position.values())))
        expected.append(
            (row["doc_id"], len(words), len(labels_by_position), *bounds, labels)
        )
    actual = collect_sorted_rows(license_report(spark, sample_dir))
    assert [row[:6] for row in actual] == sorted(expected)
    assert {row[6:] for row in actual} == {
        ("", 0.0),
        ("all-rights-reserved", 0.5),
        ("apache,apache-2.0", 0.9),
        ("cc-by-nc-4.0", 0.9),
        ("gpl,gpl-3.0", 0.9),
        ("mit", 0.9),
    }


@pytest.mark.parametrize("notice", NOTICES)
def test_labels_notice_with_most_specific_rule(scanner, notice):
    _, detections = scanner.scan(notice.encode())
    assert [label for label, *_, suppressed in detections if not suppressed] == NOTICES[
        notice
    ]


def test_keyword_prefilter_has_no_false_negatives(scanner):
    rules = built_in_rules()
    assert len(rules) > 250
    unfiltered_scanner = Scanner(
        [rule._replace(keywords=("always",)) for rule in rules]
    )
    for notice in NOTICES:
        text = f"{notice} always".encode()
        assert scanner.scan(text) == unfiltered_scanner.scan(text)


def test_resolves_overlaps_by_containment_then_priority():
    outer = Match(0, 5, 7)
    inner = Match(1, 3, 0)
    same_span = Match(0, 5, 8)
    low_priority = Match(10, 14, 5)
    high_priority = Match(13, 15, 2)
    disjoint = Match(15, 16, 9)
    assert resolve_overlaps(
        [inner, same_span, outer, low_priority, high_priority, disjoint]
    ) == {outer, high_priority, disjoint}


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, "?!"),
        (None, "é_MIT\nlicense"),
        *[(3, "w " * 500_000 + "CC0")] * 2,
    ]
    result_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_words", "detections.start", "licenses", "score")
    ) == [
        (None, 3, [1], ["mit"], 0.6),
        (1, 0, [], [], 0.0),
        (2, 0, [], [], 0.0),
        *[(3, 500_001, [500_000], ["cc0-1.0"], 0.9)] * 2,
    ]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
