"""A suffix automaton that accepts every substring of tokenized templates (Blumer et al., 1985)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNKNOWN_TOKEN = -1


class Match(NamedTuple):
    """A maximal exact match between a text and a template. Both end offsets are exclusive."""

    template: int
    template_end: int
    text_end: int
    length: int


class SuffixAutomaton:
    """A suffix automaton over templates concatenated with separators that never occur in a text.

    Template tokens must be non-negative. ``min_lengths`` is the minimum match length to report
    for each template.
    """

    def __init__(self, templates: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        self._shortest = min_lengths
        prefixes, state = [], 0
        for template_index, template in enumerate(templates):
            separator = UNKNOWN_TOKEN - 1 - template_index
            for end, (token, next_token) in enumerate(
                zip(template, [*template[1:], separator]), 1
            ):
                state = self._extend(state, token)
                prefixes.append((state, (template_index, end, next_token)))
            state = self._extend(state, separator)

        # Occurrences of each state's substrings, as (template index, end offset, next token).
        self._places: list[list[tuple[int, int, int]]] = [[] for _ in self._link]
        for state, occurrence in prefixes:
            while self._longest[state] >= min_lengths[occurrence[0]]:
                self._places[state].append(occurrence)
                state = self._link[state]

    def matching_statistics(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each token, yield the state and length of the longest suffix in any template."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, tokens: Sequence[int]) -> Iterator[Match]:
        """Yield maximal matches that meet their template's minimum length, ordered by text end."""
        min_length = min(self._shortest, default=1)
        for text_end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            if length < min_length:
                continue
            next_text_token = (
                tokens[text_end] if text_end < len(tokens) else UNKNOWN_TOKEN
            )
            seen = set()
            while length >= min_length:
                for occurrence in self._places[state]:
                    template_index, template_end, next_token = occurrence
                    is_long_enough = length >= self._shortest[template_index]
                    if (
                        is_long_enough
                        and next_token != next_text_token
                        and occurrence not in seen
                    ):
                        seen.add(occurrence)
                        yield Match(template_index, template_end, text_end, length)
                state = self._link[state]
                length = self._longest[state]

    def _extend(self, last_state: int, token: int) -> int:
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        new_state = self._add({}, 0, max_lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in transitions[state]:
            transitions[state][token] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = suffix_links[new_state] = transitions[state][token]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = self._add(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[new_state] = clone
            while state >= 0 and transitions[state][token] == target:
                transitions[state][token] = clone
                state = suffix_links[state]
        return new_state

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
