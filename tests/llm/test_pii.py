"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import pytest

from erario.llm.pii import find_pii, passes_luhn, passes_mod_97, redact_pii
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.llm.expected import core_spans

CORE_PII_TYPES = ("email", "ip", "card", "phone")


def collect_pii_spans(spark, texts, **options):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    rows = docs_df.select(
        "doc_id", find_pii("text", **options).alias("found")
    ).collect()
    return [row.found for row in sorted(rows)]


def test_core_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.-_+() 019é😀\n",
        "a@b.c",
        "10.0.0.255",
        "1.2.3.256",
        "4111 1111 1111 1111",
        "555",
    ]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(1500)
    ] + 2 * EDGE_CASE_TEXTS
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.0.0.000255",
        "+1 (555) 010-2030 4",
    ]
    actual = [
        [span[:3] for span in spans if span.kind in CORE_PII_TYPES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(core_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(CORE_PII_TYPES)


@pytest.mark.parametrize(
    "check, good",
    [
        (passes_luhn, "4111-1111-1111-1111"),
        (passes_mod_97, "GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_checksums_detect_all_single_digit_errors(check, good):
    assert check(good)
    for i in (i for i, char in enumerate(good) if char.isdigit()):
        for wrong_digit in set("0123456789") - {good[i]}:
            assert not check(good[:i] + wrong_digit + good[i + 1 :])


def test_detects_extended_pii_types_by_checksum_and_context(spark):
    expected = {
        "pay GB82WEST12345698765432 today": ["iban"],
        "pay GB83WEST12345698765432 today": [],
        "my Amex is 3782 822463 10005": ["short_card"],
        "row 3782 822463 10005": [],
        "SSN: 219-09-9999": ["ssn"],
        "SSN: 666-09-9999": [],
        "part 219-09-9999": [],
        "call (555) 010-2030": ["local_phone"],
        "call +1 (555) 010-2030": ["phone"],
        "AKIA" + "X" * 16: ["access_key"],
        'password = "made-up-4-tests"': ["secret"],
    }
    actual = collect_pii_spans(spark, list(expected))
    assert [[span.kind for span in spans] for spans in actual] == list(
        expected.values()
    )


def test_redacts_pii_adjacent_to_other_numbers_and_words(spark):
    expected = {
        "IBAN BE68 5390 0754 7034 BIC ABCDBEBB": "IBAN [IBAN] BIC ABCDBEBB",
        "AB12 ES91 2100 0418 4502 0005 1332 EUR 100": "AB12 [IBAN] EUR 100",
        "BE68 5390 0754 7034 BE68 5390 0754 7034": "[IBAN] [IBAN]",
        "4111111111111111 5500005555555559": "[EMBEDDED_CARD] [EMBEDDED_CARD]",
        "card 4111 1111 1111 1111 12 27": "card [GROUPED_CARD] 12 27",
        "card 2025 4111 1111 1111 1111": "card 2025 [GROUPED_CARD]",
        "Amex 3782 822463 10005 1234": "Amex [GROUPED_CARD] 1234",
        "call +44 20 7946 0958 2024-01-15": "call [EMBEDDED_PHONE] 2024-01-15",
        "from [2001:db8::8a2e:370:7334]:443": "from [[IPV6]]:443",
        '{"password": "made-up-4-tests"}': '{"password": "[SECRET]"}',
        "secret_access_key   = madeUp4Tests": "secret_access_key   = [SECRET]",
    }
    non_pii_texts = [
        "IBAN BE69 5390 0754 7034 BIC ABCDBEBB",
        "card 4111 1111 1111 1112 12 27",
        "sums 4111 1111 1111 1111 1227",
        "order 4111111111111111 2025",
        "grew by +1 000 000 000 000 000 000",
        "at 12:30:45, add::face::bed on 00:1a:2b:3c:4d:5e",
    ]
    docs_df = make_documents_df(spark, list(enumerate([*expected, *non_pii_texts])))
    actual = docs_df.select("doc_id", redact_pii("text")).collect()
    assert [row[1] for row in sorted(actual)] == [*expected.values(), *non_pii_texts]


def test_finds_card_after_long_sequence_of_digit_groups(spark):
    text = f"{'2025 AB12 ' * 20_000}{'2026 ' * 20_000}4111 1111 1111 1111 card"
    (spans,) = collect_pii_spans(spark, [text])
    assert text[spans[-1].start :] == "4111 1111 1111 1111 card"


def test_context_adjusts_scores_without_dropping_core_spans(spark):
    contexts = ["server", "", "version", "server " + "x" * 60]
    actual = collect_pii_spans(spark, [f"{context} 1.2.3.4" for context in contexts])
    assert [span.score for (span,) in actual] == [0.95, 0.6, 0.25, 0.6]
    assert len(collect_pii_spans(spark, ["219-09-9999"], min_score=0.3)[0]) == 1


def test_finds_pii_after_long_character_runs(spark):
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 5000}1.2.3.4 z@example.org"
    (spans,) = collect_pii_spans(spark, [text])
    assert [(span.kind, len(text) - span.end) for span in spans] == [
        ("email", 0),
        ("ip", 14),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["ñ a@example.org or 10.0.0.1.", "root@10.0.0.1 again", *EDGE_CASE_TEXTS]
    actual = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", redact_pii("text"))
        .collect()
    )
    assert [row[1] for row in sorted(actual)] == [
        "ñ [EMAIL] or [IP].",
        "[EMAIL] again",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_empty_input(spark):
    assert (
        make_documents_df(spark, [])
        .select(find_pii("text"), redact_pii("text"))
        .collect()
        == []
    )
