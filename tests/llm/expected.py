"""Brute-force reference implementations that compute the operators' expected results."""

import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.llm.corpus import Rows, words


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def remove_duplicate_spans(
    rows: Rows, tokenize, width: int, within_text: bool
) -> list[tuple]:
    """Return each row's id, token count, removed spans and remaining tokens."""

    def sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    def sliding_windows(tokens):
        tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
        return [tokens[i : i + width] for i in range(len(tokens) - width + 1)]

    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: sort_key(row[0]), reverse=True):
        first_doc_by_window.update(
            dict.fromkeys(sliding_windows(tokenize(text)), sort_key(doc_id))
        )

    result = []
    for doc_id, text in rows:
        tokens, seen, doc_key = tokenize(text), set(), sort_key(doc_id)
        removed_mask = [False] * len(tokens)
        for start, window in enumerate(sliding_windows(tokens)):
            if first_doc_by_window[window] < doc_key or window in seen:
                removed_mask[start : start + width] = [True] * width
            if within_text:
                seen.add(window)
        spans = [run.span() for run in re.finditer(b"\1+", bytes(removed_mask))]
        result.append(
            (
                doc_id,
                len(tokens),
                spans,
                [
                    token
                    for token, is_removed in zip(tokens, removed_mask)
                    if not is_removed
                ],
            )
        )
    return result


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_pairs(rows: Rows, width: int, threshold: float) -> dict[tuple, Fraction]:
    """Return the Jaccard similarity of every pair of ids at or above the threshold."""
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles_by_id):
        for shingle in shingles_by_id[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    similarities = {
        (a, b): Fraction(n, len(shingles_by_id[a]) + len(shingles_by_id[b]) - n)
        for (a, b), n in overlap_counts.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def component_roots(rows: Rows, edges) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id, _ in rows}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def core_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the type, start and end of each email, IP address, card number and phone number."""

    def extract_digits(candidate):
        return [int(character) for character in candidate if character.isdigit()]

    def is_card_number(candidate):
        weighted_digits = (
            d * (1 + position % 2)
            for position, d in enumerate(reversed(extract_digits(candidate)))
        )
        return (
            16 <= len(extract_digits(candidate)) <= 19
            and sum(d - 9 * (d > 9) for d in weighted_digits) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_phrase_matches(
    text: str | None, phrases: dict[str, str]
) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count, and the start index and label of every phrase match."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower().decode())
    tokenized_phrases = [(phrase.split(), label) for phrase, label in phrases.items()]
    starts = range(len(tokens))
    return len(tokens), [
        (i, label)
        for i in starts
        for phrase, label in tokenized_phrases
        if tokens[i : i + len(phrase)] == phrase
    ]


def base_signals(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def min_substring_edit_distance(item: list[str], text: list[str]) -> int:
    """Return the minimum word-level edit distance between an item and any substring of a text."""
    costs = [0] * (len(text) + 1)
    for item_word in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (item_word != text_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        total_weight = sum(weights[source] for source in pending_sources)
        allocations = {
            source: remaining_budget * weights[source] / (total_weight or 1)
            for source in pending_sources
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in pending_sources
            if allocations[s] > max_epochs * sizes[s]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets
