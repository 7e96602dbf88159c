"""Test PII seed detection against Python regexes, plus identifier bootstrapping and redaction.

All addresses, numbers and handles here are synthetic.
"""

import hashlib
import random
import re

import pytest

from batchward.llm import queries
from batchward.llm.documents import DOCUMENTS
from batchward.llm.personal_data import PersonalDataFinder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_from_texts
from tests.support import column, collect_records, make_df, stored


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def discover_identifiers(
    spark, texts: list[str], seeds_df=None, **finder_kwargs
) -> dict[str, str]:
    spans_df = PersonalDataFinder(**finder_kwargs).find(
        make_documents_from_texts(spark, texts), seeds_df
    )
    return {
        texts[row["doc_id"]][span["start"] : span["end"]]: span["resembles"]
        for row in collect_records(spans_df)
        for span in row["spans"]
        if span["kind"] == "identifier"
    }


def test_seeds_match_reference_regexes_on_random_fragments(spark):
    fragments = [
        "a@b.example",
        "4111 1111 1111 1111",
        "192.0.2.0255",
        "+1 (202) 555-0100",
        "256",
    ]
    fragments += [*"@.-_+ 7é😀\n"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(400)),
    ]
    spans_per_doc = column(
        PersonalDataFinder(steps=0).find(make_documents_from_texts(spark, texts)),
        "spans",
        "doc_id",
    )
    for text, spans in zip(texts, spans_per_doc, strict=True):
        seeds = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] != "identifier"
        ]
        assert seeds == find_seed_spans(text), text


def test_query_hashes_seed_spans_and_ignores_random_contexts(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored(DOCUMENTS, sample_dir)}
    for row in collect_records(queries.personal_data(spark, sample_dir)):
        seeds = find_seed_spans(texts[row["doc_id"]])
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in seeds)
        assert row["spans"] == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in REFERENCE_DETECTORS
        )


def make_two_hop_corpus() -> list[str]:
    """Build texts where handles share a context with emails, and a code shares one only with handles."""
    return [
        *(f"Please contact: user{n}@mail.example" for n in range(8)),
        *(f"please contact @handle_{n}" for n in range(4)),
        *(f"Signed in as @handle_{n}" for n in range(4)),
        "signed in as zx81-4477",
        "Much later, zx81-4477 left.",
        *(f"part number AB-{n}0000" for n in range(6)),
    ]


@pytest.mark.usefixtures("either_plan")
def test_discovers_identifiers_transitively(spark):
    expected = dict.fromkeys(
        [*(f"@handle_{n}" for n in range(4)), "zx81-4477"], "email"
    )
    assert discover_identifiers(spark, make_two_hop_corpus()) == expected


def test_single_step_discovers_only_one_hop_identifiers(spark):
    assert set(discover_identifiers(spark, make_two_hop_corpus(), steps=1)) == {
        f"@handle_{n}" for n in range(4)
    }


def test_learns_no_patterns_from_common_words_or_duplicate_seeds(spark):
    common_word_texts = [
        *(f"the user{n}@mail.example" for n in range(8)),
        "the model-3000",
        "the end " * 50,
    ]
    duplicate_seed_texts = ["write to one@mail.example"] * 20 + ["write to room-1234"]
    assert discover_identifiers(spark, common_word_texts + duplicate_seed_texts) == {}


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    seed_rows = [(f"P-0000{n}", "patient") for n in range(4)]
    seeds_df = make_df(spark, "value string, kind string", seed_rows)
    identifiers = discover_identifiers(
        spark, [f"patient P-0000{n}" for n in range(6)], seeds_df
    )
    assert identifiers == {f"P-0000{n}": "patient" for n in range(6)}


@pytest.mark.usefixtures("either_plan")
def test_redaction_replaces_all_spans_and_preserves_other_text(spark):
    expected = {
        "😀 a@b.example, 𝒳 192.0.2.1\n": "😀 <email>, 𝒳 <ip>\n",
        "4111111111111111@b.example": "<email>",
        "+1 202 555 0100x@b.example!": "<phone>!",
        "192.0.2.1+1 202 555 0100": "<ip><phone>",
        "Much later, zx81-4477 left.": "Much later, <identifier> left.",
        "part number AB-00000": "part number AB-00000",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = make_documents_from_texts(spark, [*expected, *make_two_hop_corpus()])
    redacted = collect_records(
        PersonalDataFinder(steps=2).redact(docs.union(docs.where("doc_id = 0")))
    )
    duplicate_text, *texts = column(redacted, "text", "doc_id")
    assert (
        texts[: len(expected)] == list(expected.values()) and duplicate_text == texts[0]
    )
    assert len(texts) == docs.count() and not any("@" in (text or "") for text in texts)
    assert all(row["n_chars"] == len(row["text"] or "") for row in redacted)
