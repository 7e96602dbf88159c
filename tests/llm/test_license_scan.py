"""Test licence detection against a brute-force scan with no prefilter and pairwise overlap checks."""

import random
import re

import pytest

from batchward.llm import queries
from batchward.llm.documents import DOCUMENTS
from batchward.llm.license_rules import FAMILY_NAMES, RULES, Rule
from batchward.llm.license_scan import sort_by_priority, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_from_texts
from tests.support import column, collect_records, stored

NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NoDerivs 3.0": ["cc-by-nd-3.0"],
    "https://creativecommons.org/licenses/by/2.5/": ["cc-by-2.5"],
    "GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "the GNU General Public License v2.0 or later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "MIT License. All rights reserved.": ["mit", "all-rights-reserved"],
    "BSD 3-Clause Clear": ["bsd-3-clause-clear"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Submit license plates, acc by, émit license, Software mit Lizenz": [],
}


def tokenize_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_rule_matches(text: str | None, rules) -> list[tuple]:
    normalized = f" {' '.join(tokenize_words(text))} "
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
        )
        for rank, rule in enumerate(sort_by_priority(rules))
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )


def resolve_overlaps(matches: list[tuple]) -> list[tuple]:
    def subsumes(a: tuple, b: tuple) -> bool:
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    outer = [b for b in matches if not any(subsumes(a, b) for a in matches)]
    return [
        b
        for b in outer
        if not any(a[0] < b[1] and b[0] < a[1] and a[2] < b[2] for a in outer)
    ]


def test_notices_get_most_specific_label(spark):
    detections_per_doc = column(
        scan_licenses(make_documents_from_texts(spark, NOTICES)), "detections", "doc_id"
    )
    assert [
        [d["label"] for d in detections] for detections in detections_per_doc
    ] == list(NOTICES.values())


def test_rules_are_unique_and_patterns_contain_their_keyword():
    assert len(set(RULES)) == len(RULES) > 300
    assert [
        rule for rule in RULES if not re.search(rf"\b{rule.keyword}\b", rule.pattern)
    ] == []


FRAGMENTS = [*NOTICES, "cc by", "2.0"]
OVERLAPPING_RULES = [
    Rule(p, p[0], p, 1 - n / 10)
    for n, p in enumerate(["b c", "a b", "c a b a", "a( a)+"])
]


@pytest.mark.parametrize(
    ("rules", "parts"), [(RULES, FRAGMENTS), (OVERLAPPING_RULES, "abc")]
)
def test_detections_match_brute_force_scan(spark, rules, parts):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(parts, k=12)) for _ in range(100)),
    ]
    for row in collect_records(
        scan_licenses(make_documents_from_texts(spark, texts), rules)
    ):
        text = texts[row["doc_id"]]
        actual = [(d["start"], d["end"], d["rank"]) for d in row["detections"]]
        assert actual == resolve_overlaps(find_rule_matches(text, rules)), text
        assert row["n_words"] == len(tokenize_words(text))


def test_query_reports_family_names_even_when_suppressed(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(DOCUMENTS, sample_dir)}
    rows = collect_records(queries.license_scan(spark, sample_dir))
    assert any(row["labels"] != row["base_labels"] != "" for row in rows)
    for row in rows:
        matches = find_rule_matches(texts[row["doc_id"]], FAMILY_NAMES)
        starts = [start for start, _, _ in matches] or [None]
        labels = sorted({FAMILY_NAMES[rank].label for _, _, rank in matches})
        assert (row["first_word"], row["last_word"]) == (starts[0], starts[-1])
        assert (row["n_base"], row["base_labels"]) == (len(matches), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == (row["labels"] != "")
