"""Tests for the suffix automaton (against brute force) and license scans of synthetic notices."""

import random

import pytest

from erario.llm.license_templates import BASE_PHRASE_LABELS, TEMPLATES, Template
from erario.llm.licenses import scan_licenses
from erario.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.llm.expected import find_phrase_matches

NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.exact
}


def run_license_scan(spark, texts, **options):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    scans = docs_df.select("doc_id", scan_licenses("text", **options)).collect()
    return [scan for _, scan in sorted(scans)]


def common_suffix_length(left, right):
    pairs = list(zip(reversed(left), reversed(right)))
    return next((i for i, (a, b) in enumerate(pairs) if a != b), len(pairs))


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_and_maximal_matches_equal_brute_force(seed):
    rng = random.Random(seed)
    templates = [rng.choices(range(3), k=rng.randrange(1, 25)) for _ in range(4)]
    min_lengths = [rng.randrange(1, 5) for _ in templates]
    text = rng.choices(range(-1, 3), [1, 5, 5, 5], k=80)
    lengths = {
        (template_id, end, text_end): common_suffix_length(
            template[:end], text[:text_end]
        )
        for template_id, template in enumerate(templates)
        for end in range(1, len(template) + 1)
        for text_end in range(1, len(text) + 1)
    }
    automaton = SuffixAutomaton(templates, min_lengths)
    for text_end, (_, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(n for key, n in lengths.items() if key[2] == text_end)
    assert sorted(automaton.maximal_matches(text)) == [
        (template_id, end, text_end, n)
        for (template_id, end, text_end), n in lengths.items()
        if n >= min_lengths[template_id]
        and not lengths.get((template_id, end + 1, text_end + 1))
    ]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    fragments = "cc CC by BY- general public License, all rights reserved. é x".split()
    fragments += list(BASE_PHRASE_LABELS)
    texts = [rng.choice(" _\n").join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += [
        "cc",
        "by",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x " * 600_000 + "cc by " * 3000,
    ]
    for text, scan in zip(texts, run_license_scan(spark, texts), strict=True):
        matches = [
            (f.start, f.label)
            for f in scan.findings
            if f.label in BASE_PHRASE_LABELS.values()
        ]
        assert (scan.n_words, matches) == find_phrase_matches(text, BASE_PHRASE_LABELS)


def test_each_notice_matches_only_its_own_template(spark):
    templates = [template for template in TEMPLATES if not template.exact]
    texts = [f"intro {text} outro" for text in NOTICES.values()]
    scans = run_license_scan(spark, texts, templates=templates)
    actual = [[(f.label, f.start, f.coverage) for f in scan.findings] for scan in scans]
    assert actual == [[(label, 1, 1.0)] for label in NOTICES]


def test_matches_are_chained_across_edits_but_only_in_order(spark):
    words = [f"w{n}" for n in range(40)]
    templates = [Template("first", " ".join(words)), Template("tied", " ".join(words))]
    texts = [
        [*words[:10], "an", "insertion", *words[10:20], *words[23:]],
        [*words[20:], *words[:20]],
        [*words[:20], *["far"] * 13, *words[20:]],
        [*words, *words],
    ]
    edited, swapped, gapped, repeated = run_license_scan(
        spark, map(" ".join, texts), templates=templates
    )
    assert edited.findings == [("first", 0, 39, 37 / 40, [(0, 10), (10, 20), (23, 40)])]
    assert swapped.findings == gapped.findings == []
    assert [finding[:3] for finding in repeated.findings] == [
        ("first", 0, 40),
        ("first", 40, 80),
    ]


def test_handles_empty_input(spark):
    assert run_license_scan(spark, []) == []
