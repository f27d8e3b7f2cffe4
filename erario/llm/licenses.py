"""Detect licence text in documents.

All templates are tokenized and indexed in one suffix automaton. A single pass over each text
yields its maximal matches with every template. Matches that occur in the same order in the text
and a template are then chained across small edits, and chains with enough coverage are reported.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from erario.llm.license_templates import TEMPLATES, Template
from erario.llm.suffix_automaton import UNKNOWN_TOKEN, Match, SuffixAutomaton
from erario.llm.texts import Texts, Words, tokenize_alphanumeric, ascii_lower, slices

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_FINDING_FIELDS = {
    "label": pa.string(),
    **_SPAN_FIELDS,
    "coverage": pa.float64(),
    "template_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
}
_SCAN_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(pa.struct(_FINDING_FIELDS))}
)


def scan_licenses(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    min_match_words: int = 4,
    max_gap_words: int = 12,
    min_coverage: float = 0.7,
) -> Column:
    """Return a struct column of ``n_words`` and the licence ``findings``, sorted by start.

    A finding has a ``label``, zero-based ``start`` and exclusive ``end`` word offsets, the
    ``coverage`` of its template and the matched ``template_spans``. Exact templates are reported at
    every occurrence. When other templates overlap, the one with the highest product of matched
    words and coverage is kept, with ties broken by template order.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.

    A null or empty text has no words or findings, and long texts are never truncated. This is a
    column expression, so it does not affect other columns, duplicate rows or empty tables.
    """
    scanner = _Scanner(templates, min_match_words, max_gap_words, min_coverage)

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row
                for row_slice in slices(texts)
                for row in scanner.scan(texts[row_slice])
            ],
            _SCAN_TYPE,
        )

    return scan(text)


class _Chain(NamedTuple):
    """A linked list of matches, with its matched word count and start offset in the text."""

    last: Match
    before: "_Chain | None"
    covered: int
    start: int


class _Scanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = _words(pa.array([template.text for template in templates], pa.string()))
        encoded = words.to_arrow().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        tokens = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        if min_match < 1 or not all(tokens):
            raise ValueError("Templates and matches need at least one word")
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._vocabulary = encoded.dictionary
        self._lengths = list(map(len, tokens))
        min_match_lengths = [
            length if template.exact else min(length, min_match)
            for template, length in zip(templates, self._lengths)
        ]
        self._automaton = SuffixAutomaton(tokens, min_match_lengths)

    def scan(self, texts: pa.Array) -> Iterator[dict]:
        words = _words(texts)
        tokens = (
            pc.index_in(words.to_arrow(), self._vocabulary)
            .fill_null(UNKNOWN_TOKEN)
            .to_numpy()
        )
        # The first unknown token in a run resets the automaton, so the rest can be skipped.
        is_known = tokens != UNKNOWN_TOKEN
        scan_positions = np.flatnonzero(is_known | np.roll(is_known, 1))
        positions_by_text = np.split(
            scan_positions, np.searchsorted(scan_positions, words.offsets[1:-1])
        )
        for positions, doc_start, doc_end in zip(
            positions_by_text, words.offsets.tolist(), words.offsets[1:].tolist()
        ):
            matches = defaultdict(list)
            for match in self._automaton.maximal_matches(tokens[positions].tolist()):
                end = int(positions[match.text_end - 1]) + 1 - doc_start
                matches[match.template].append(match._replace(text_end=end))
            findings = sorted(
                self._findings(matches, doc_end - doc_start),
                key=lambda finding: finding["start"],
            )
            yield {"n_words": doc_end - doc_start, "findings": findings}

    def _findings(
        self, matches: dict[int, list[Match]], n_words: int
    ) -> Iterator[dict]:
        candidates = []
        for template_index, template_matches in sorted(matches.items()):
            if self._templates[template_index].exact:
                yield from (
                    self._finding(_start_chain(match)) for match in template_matches
                )
            else:
                candidates += _find_best_chains(template_matches, self._max_gap)
        covered_mask = bytearray(n_words)
        for chain in sorted(
            candidates,
            key=lambda candidate: -candidate.covered * self._coverage(candidate),
        ):
            start, end = chain.start, chain.last.text_end
            if self._coverage(chain) >= self._min_coverage and not any(
                covered_mask[start:end]
            ):
                covered_mask[start:end] = b"\1" * (end - start)
                yield self._finding(chain)

    def _coverage(self, chain: _Chain) -> float:
        return chain.covered / self._lengths[chain.last.template]

    def _finding(self, chain: _Chain) -> dict:
        spans, node = [], chain
        while node:
            n_added = node.covered - (node.before.covered if node.before else 0)
            spans.append((node.last.template_end - n_added, node.last.template_end))
            node = node.before
        return {
            "label": self._templates[chain.last.template].label,
            "start": chain.start,
            "end": chain.last.text_end,
            "coverage": self._coverage(chain),
            "template_spans": spans[::-1],
        }


def _find_best_chains(matches: Sequence[Match], max_gap: int) -> list[_Chain]:
    """Return the best chain ending at each match. Expects one template's matches in text order."""
    chains = []
    for match in matches:
        best = _start_chain(match)
        for previous in reversed(chains):
            text_step = match.text_end - previous.last.text_end
            template_step = match.template_end - previous.last.template_end
            if text_step - match.length > max_gap:
                break
            n_added = min(match.length, text_step, template_step)
            can_extend = n_added > 0 and template_step - match.length <= max_gap
            if can_extend and previous.covered + n_added > best.covered:
                best = _Chain(
                    match, previous, previous.covered + n_added, previous.start
                )
        chains.append(best)
    return chains


def _start_chain(match: Match) -> _Chain:
    return _Chain(match, None, match.length, match.text_end - match.length)


def _words(texts: pa.Array) -> Words:
    return tokenize_alphanumeric(ascii_lower(Texts.of(texts)))
